SELECT user_id, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE status IN ('confirmed', 'completed')) AS BIGINT) AS realised,
       CAST(coalesce(sum(amount) FILTER (WHERE status IN ('confirmed', 'completed') AND upper(trim(currency)) = 'EUR'), 0) AS DECIMAL(28, 2)) AS gross_eur,
       min(created_at) AS first_booking_at, max(created_at) AS last_booking_at,
       CAST(count(DISTINCT venue_id) AS BIGINT) AS distinct_venues
FROM bookings GROUP BY user_id
