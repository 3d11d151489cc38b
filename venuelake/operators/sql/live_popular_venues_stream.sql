SELECT * FROM (__POPULAR_VENUES__)
