WITH v AS (
  SELECT CAST(timezone('UTC', pv.ts) AS DATE) AS day,
         CASE WHEN user_id IS NOT NULL THEN 'u' || CAST(user_id AS VARCHAR)
              WHEN session_id IS NOT NULL AND session_id <> '' THEN 's' || session_id END AS visitor,
         ve.venue_id IS NOT NULL AS credited
  FROM (__PAGE_VIEWS__) pv
  LEFT JOIN venues ve ON regexp_full_match(pv.page, '/venues/[0-9]+')
       AND ve.venue_id = TRY_CAST(regexp_extract(pv.page, '^/venues/([0-9]+)$', 1) AS BIGINT)
), vs AS (
  SELECT day, count(DISTINCT visitor) AS visitors, count(DISTINCT visitor) FILTER (WHERE credited) AS venue_visitors
  FROM v WHERE visitor IS NOT NULL GROUP BY day
), bs AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(DISTINCT user_id) AS bookers, count(*) AS bookings
  FROM bookings GROUP BY 1
)
SELECT coalesce(vs.day, bs.day) AS day, CAST(coalesce(visitors, 0) AS BIGINT) AS visitors,
       CAST(coalesce(venue_visitors, 0) AS BIGINT) AS venue_visitors, CAST(coalesce(bookers, 0) AS BIGINT) AS bookers,
       CAST(coalesce(bookings, 0) AS BIGINT) AS bookings
FROM vs FULL JOIN bs ON vs.day = bs.day
