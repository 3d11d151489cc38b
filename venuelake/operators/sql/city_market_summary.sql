WITH vc AS (
  SELECT TRY_CAST(regexp_extract(page, '^/venues/([0-9]+)$', 1) AS BIGINT) AS venue_id, count(*) AS n
  FROM (__PAGE_VIEWS__) WHERE regexp_full_match(page, '/venues/[0-9]+') GROUP BY 1
), b AS (
  SELECT venue_id, count(*) AS bookings,
         sum(amount) FILTER (WHERE status IN ('confirmed', 'completed') AND upper(trim(currency)) = 'EUR') AS gross
  FROM bookings GROUP BY venue_id
), r AS (SELECT venue_id, count(*) AS reviews, sum(rating) AS s FROM reviews GROUP BY venue_id)
SELECT c.city_key, CAST(count(*) AS BIGINT) AS venues, CAST(count(*) FILTER (WHERE c.is_featured) AS BIGINT) AS featured,
       CAST(coalesce(sum(vc.n), 0) AS BIGINT) AS views, CAST(coalesce(sum(b.bookings), 0) AS BIGINT) AS bookings,
       CAST(coalesce(sum(b.gross), 0) AS DECIMAL(28, 2)) AS gross_eur,
       CAST(coalesce(sum(r.reviews), 0) AS BIGINT) AS reviews, sum(r.s)::DOUBLE / sum(r.reviews) AS avg_rating
FROM (__CITY_KEYS__) c LEFT JOIN vc USING (venue_id) LEFT JOIN b USING (venue_id) LEFT JOIN r USING (venue_id)
GROUP BY c.city_key
