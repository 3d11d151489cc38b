WITH cv AS (SELECT venue_id, user_id, ts FROM (__CREDITED_VIEWS__) WHERE user_id IS NOT NULL),
viewers AS (SELECT venue_id, count(DISTINCT user_id) AS viewers FROM cv GROUP BY venue_id),
conv AS (
  SELECT venue_id, count(DISTINCT user_id) AS converted FROM (
    SELECT DISTINCT cv.venue_id, cv.user_id FROM cv JOIN bookings b
      ON b.venue_id = cv.venue_id AND b.user_id = cv.user_id
     AND b.created_at >= cv.ts AND b.created_at <= cv.ts + INTERVAL 168 HOURS) GROUP BY venue_id
)
SELECT v.venue_id, CAST(coalesce(viewers, 0) AS BIGINT) AS viewers, CAST(coalesce(converted, 0) AS BIGINT) AS converted,
       CASE WHEN coalesce(viewers, 0) > 0 THEN coalesce(converted, 0)::DOUBLE / viewers END AS conversion_rate
FROM venues v LEFT JOIN viewers USING (venue_id) LEFT JOIN conv USING (venue_id)
