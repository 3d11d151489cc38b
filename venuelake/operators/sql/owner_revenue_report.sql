WITH per_venue AS (
  SELECT venue_id, upper(trim(currency)) AS currency_code, count(*) AS bookings,
         count(*) FILTER (WHERE status IN ('confirmed', 'completed')) AS realised,
         coalesce(sum(amount) FILTER (WHERE status IN ('confirmed', 'completed')), 0) AS gross,
         coalesce(sum(amount) FILTER (WHERE status IN ('confirmed', 'completed')), 0)
           - coalesce(sum(payment.fee) FILTER (WHERE status IN ('confirmed', 'completed')), 0) AS net
  FROM bookings WHERE venue_id IN (SELECT venue_id FROM venues)
  GROUP BY 1, 2
), owned AS (SELECT owner_id, count(*) AS venues_owned FROM venues GROUP BY owner_id)
SELECT v.owner_id, p.currency_code, CAST(any_value(o.venues_owned) AS BIGINT) AS venues_owned,
       CAST(count(*) AS BIGINT) AS venues_with_bookings, CAST(sum(p.bookings) AS BIGINT) AS bookings,
       CAST(sum(p.realised) AS BIGINT) AS realised, CAST(sum(p.gross) AS DECIMAL(28, 2)) AS gross,
       CAST(sum(p.net) AS DECIMAL(28, 2)) AS net
FROM per_venue p JOIN venues v USING (venue_id) JOIN owned o ON o.owner_id = v.owner_id
GROUP BY v.owner_id, p.currency_code
