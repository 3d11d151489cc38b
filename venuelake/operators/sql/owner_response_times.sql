WITH owned AS (SELECT b.booking_id, b.created_at, v.owner_id FROM bookings b JOIN venues v USING (venue_id)),
answers AS (
  SELECT o.booking_id, arg_min(c.status, (c.changed_at, c.change_id)) AS answer, min(c.changed_at) AS answered_at
  FROM owned o JOIN booking_status_changes c ON c.booking_id = o.booking_id AND c.changed_at >= o.created_at
  WHERE c.status IN ('confirmed', 'cancelled') GROUP BY o.booking_id
), waited AS (
  SELECT owner_id, answer, (epoch_us(answered_at) - epoch_us(created_at)) / 1e6 AS s FROM owned LEFT JOIN answers USING (booking_id)
)
SELECT owner_id, CAST(count(*) AS BIGINT) AS bookings, CAST(count(*) FILTER (WHERE answer = 'confirmed') AS BIGINT) AS confirmed,
       CAST(count(*) FILTER (WHERE answer = 'cancelled') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE answer IS NULL) AS BIGINT) AS unanswered,
       list_sort(list(s) FILTER (WHERE s IS NOT NULL))[CAST(ceil(count(s) * 50 / 100) AS BIGINT)] AS p50_s,
       list_sort(list(s) FILTER (WHERE s IS NOT NULL))[CAST(ceil(count(s) * 90 / 100) AS BIGINT)] AS p90_s, avg(s) AS mean_s
FROM waited GROUP BY owner_id
