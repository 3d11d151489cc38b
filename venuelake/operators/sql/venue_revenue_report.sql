SELECT venue_id, upper(trim(currency)) AS currency_code,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE status IN ('confirmed', 'completed')) AS BIGINT) AS realised,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded,
       CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
       CAST(coalesce(sum(amount) FILTER (WHERE status IN ('confirmed', 'completed')), 0) AS DECIMAL(28, 2)) AS gross,
       CAST(coalesce(sum(payment.fee) FILTER (WHERE status IN ('confirmed', 'completed')), 0) AS DECIMAL(28, 2)) AS fees,
       CAST(coalesce(sum(amount) FILTER (WHERE status IN ('confirmed', 'completed')), 0)
            - coalesce(sum(payment.fee) FILTER (WHERE status IN ('confirmed', 'completed')), 0) AS DECIMAL(28, 2)) AS net
FROM bookings
WHERE venue_id IN (SELECT venue_id FROM venues)
GROUP BY venue_id, upper(trim(currency))
