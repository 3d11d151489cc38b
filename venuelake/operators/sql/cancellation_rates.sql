SELECT v.category, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE b.status = 'cancelled') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE b.status = 'refunded') AS BIGINT) AS refunded,
       (count(*) FILTER (WHERE b.status IN ('cancelled', 'refunded')))::DOUBLE / count(*) AS cancel_rate
FROM bookings b JOIN venues v USING (venue_id) GROUP BY v.category
