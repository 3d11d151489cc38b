WITH after_creates AS (__CREATE_VENUES__),
p AS (SELECT * FROM (__UPDATE_OUTCOMES__) WHERE outcome IN ('applied', 'empty_patch')),
m AS (
  SELECT venue_id, max(received_at) AS patched_at,
         arg_max(name, (received_at, request_id)) FILTER (WHERE name IS NOT NULL) AS p_name,
         arg_max(city, (received_at, request_id)) FILTER (WHERE city IS NOT NULL) AS p_city,
         arg_max(category, (received_at, request_id)) FILTER (WHERE category IS NOT NULL) AS p_category,
         arg_max(capacity, (received_at, request_id)) FILTER (WHERE capacity IS NOT NULL) AS p_capacity,
         arg_max(price_per_hour, (received_at, request_id)) FILTER (WHERE price_per_hour IS NOT NULL) AS p_price,
         arg_max(description, (received_at, request_id)) FILTER (WHERE description IS NOT NULL) AS p_description
  FROM p GROUP BY venue_id
)
SELECT a.venue_id, a.owner_id, coalesce(p_name, a.name) AS name, coalesce(p_city, a.city) AS city,
       a.address, coalesce(p_category, a.category) AS category, coalesce(p_capacity, a.capacity) AS capacity,
       coalesce(p_price, a.price_per_hour) AS price_per_hour, a.is_featured, a.amenities,
       coalesce(p_description, a.description) AS description, a.created_at,
       CASE WHEN patched_at IS NULL THEN a.updated_at ELSE greatest(a.updated_at, patched_at) END AS updated_at
FROM after_creates a LEFT JOIN m USING (venue_id)
