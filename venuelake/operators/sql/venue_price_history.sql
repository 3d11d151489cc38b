WITH h AS (SELECT * FROM (__VENUE_HISTORY__)), starts AS (
  SELECT * FROM (SELECT *, lag(price_per_hour) OVER (PARTITION BY venue_id ORDER BY version) AS old FROM h)
  WHERE version = 0 OR price_per_hour IS DISTINCT FROM old
), periods AS (
  SELECT venue_id, CAST(row_number() OVER w - 1 AS INTEGER) AS period, price_per_hour, valid_from, lead(valid_from) OVER w AS valid_to
  FROM starts WINDOW w AS (PARTITION BY venue_id ORDER BY version)
), counted AS (
  SELECT p.*, (SELECT count(*) FROM bookings b WHERE b.venue_id = p.venue_id AND (p.valid_from IS NULL OR b.created_at >= p.valid_from)
                 AND (p.valid_to IS NULL OR b.created_at < p.valid_to)) AS bookings
  FROM periods p
)
SELECT *, CASE WHEN sum(bookings) OVER (PARTITION BY venue_id) > 0
               THEN CAST(bookings AS DOUBLE) / sum(bookings) OVER (PARTITION BY venue_id) END AS booking_share
FROM counted
