WITH s AS (SELECT user_id, city AS city_key, ts FROM (__SEARCHES__) WHERE user_id IS NOT NULL AND city IS NOT NULL),
b AS (
  SELECT b.user_id, c.city_key, b.created_at FROM bookings b JOIN (__CITY_KEYS__) c USING (venue_id)
  WHERE c.city_key IS NOT NULL
), conv AS (
  SELECT s.city_key, count(DISTINCT s.user_id) AS converted_searchers
  FROM s JOIN b ON b.user_id = s.user_id AND b.city_key = s.city_key
   AND b.created_at >= s.ts AND b.created_at <= s.ts + INTERVAL 168 HOURS
  GROUP BY s.city_key
)
SELECT s.city_key, CAST(count(*) AS BIGINT) AS searches, CAST(count(DISTINCT s.user_id) AS BIGINT) AS searchers,
       CAST(coalesce(any_value(conv.converted_searchers), 0) AS BIGINT) AS converted_searchers,
       coalesce(any_value(conv.converted_searchers), 0)::DOUBLE / count(DISTINCT s.user_id) AS conversion_rate
FROM s LEFT JOIN conv USING (city_key) GROUP BY s.city_key
