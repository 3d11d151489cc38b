WITH d AS (SELECT venue_id, day, count(*) AS views FROM (__CREDITED_VIEWS__) GROUP BY venue_id, day),
s AS (
  SELECT v.venue_id,
         coalesce(sum(d.views) FILTER (WHERE d.day BETWEEN DATE '2026-06-24' AND DATE '2026-06-30'), 0) AS recent_views,
         coalesce(sum(d.views) FILTER (WHERE d.day BETWEEN DATE '2026-06-17' AND DATE '2026-06-23'), 0) AS previous_views
  FROM venues v LEFT JOIN d USING (venue_id) GROUP BY v.venue_id
)
SELECT CAST(row_number() OVER (ORDER BY recent_views - previous_views DESC, venue_id) AS INTEGER) AS rank,
       venue_id, CAST(recent_views AS BIGINT) AS recent_views, CAST(previous_views AS BIGINT) AS previous_views,
       CASE WHEN previous_views <> 0 THEN (recent_views - previous_views)::DOUBLE / previous_views END AS growth
FROM s ORDER BY recent_views - previous_views DESC, venue_id LIMIT 20
