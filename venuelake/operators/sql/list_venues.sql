SELECT * FROM venues
WHERE category IN ('villa', 'loft') AND is_featured = true
ORDER BY venue_id
LIMIT 25 OFFSET 10
