WITH leads AS (
  SELECT v.category, CAST(b.event_date - CAST(timezone('UTC', b.created_at) AS DATE) AS INTEGER) AS d
  FROM bookings b JOIN venues v USING (venue_id)
), c AS (SELECT category, d, count(*) AS k FROM leads GROUP BY category, d),
r AS (SELECT category, d, k, sum(k) OVER (PARTITION BY category ORDER BY d) AS cum,
             sum(k) OVER (PARTITION BY category) AS n FROM c)
SELECT category, CAST(sum(k) AS BIGINT) AS bookings, CAST(min(d) AS INTEGER) AS min_days,
       CAST(min(d) FILTER (WHERE cum * 100 >= 50 * n) AS INTEGER) AS p50_days,
       CAST(min(d) FILTER (WHERE cum * 100 >= 90 * n) AS INTEGER) AS p90_days,
       CAST(max(d) AS INTEGER) AS max_days, (sum(d * k) / sum(k))::DOUBLE AS mean_days
FROM r GROUP BY category
