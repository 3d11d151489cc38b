SELECT venue_id, owner_id, name, city, address, category, capacity, price_per_hour, is_featured,
       amenities, description, created_at, updated_at FROM venues
UNION ALL
SELECT venue_id, caller_id, name, city, NULL, category, capacity, price_per_hour, false,
       CAST([] AS VARCHAR[]), description, received_at, received_at
FROM (__CREATE_OUTCOMES__) WHERE outcome = 'created'
