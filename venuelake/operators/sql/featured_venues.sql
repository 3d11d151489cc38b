SELECT * FROM venues WHERE is_featured
