WITH created AS (SELECT * FROM (__CREATE_OUTCOMES__) WHERE outcome = 'created'),
base AS (
  SELECT venue_id, owner_id, name, city, category, capacity, price_per_hour, description,
         CAST(NULL AS TIMESTAMPTZ) AS valid_from, 0 AS stage, CAST(NULL AS BIGINT) AS request_id FROM venues
  UNION ALL
  SELECT venue_id, caller_id, name, city, category, capacity, price_per_hour, description, received_at, 0, NULL
  FROM created
), applied AS (
  SELECT u.venue_id, NULL AS owner_id, u.name, u.city, u.category, u.capacity, u.price_per_hour, u.description,
         u.received_at AS valid_from, 1 AS stage, u.request_id
  FROM (__UPDATE_OUTCOMES__) u WHERE outcome = 'applied'
), steps AS (SELECT * FROM base UNION ALL SELECT * FROM applied),
v AS (
  SELECT venue_id,
         CAST(row_number() OVER w - 1 AS INTEGER) AS version, valid_from,
         lead(valid_from) OVER w AS valid_to,
         last_value(owner_id IGNORE NULLS) OVER r AS owner_id,
         last_value(name IGNORE NULLS) OVER r AS name,
         last_value(city IGNORE NULLS) OVER r AS city,
         last_value(category IGNORE NULLS) OVER r AS category,
         last_value(capacity IGNORE NULLS) OVER r AS capacity,
         last_value(price_per_hour IGNORE NULLS) OVER r AS price_per_hour,
         last_value(description IGNORE NULLS) OVER r AS description,
         count(*) OVER (PARTITION BY venue_id) AS n
  FROM steps
  WINDOW w AS (PARTITION BY venue_id ORDER BY stage, valid_from NULLS FIRST, request_id NULLS FIRST),
         r AS (PARTITION BY venue_id ORDER BY stage, valid_from NULLS FIRST, request_id NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT venue_id, version, valid_from, valid_to, version = n - 1 AS is_current, owner_id, name, city, category,
       capacity, price_per_hour, description
FROM v
