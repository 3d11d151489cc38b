WITH vc AS (
  SELECT TRY_CAST(regexp_extract(page, '^/venues/([0-9]+)$', 1) AS BIGINT) AS venue_id, count(*) AS n
  FROM (__PAGE_VIEWS__) WHERE regexp_full_match(page, '/venues/[0-9]+') GROUP BY 1
), b AS (SELECT venue_id, count(*) AS bookings, sum(amount) AS revenue FROM bookings GROUP BY venue_id),
r AS (SELECT venue_id, count(*) AS reviews, sum(rating) AS s FROM reviews GROUP BY venue_id)
SELECT v.is_featured, CAST(count(*) AS BIGINT) AS venues,
       coalesce(sum(vc.n), 0)::DOUBLE / count(*) AS avg_views,
       coalesce(sum(b.bookings), 0)::DOUBLE / count(*) AS avg_bookings,
       coalesce(sum(b.revenue), 0)::DOUBLE / count(*) AS avg_revenue,
       sum(r.s)::DOUBLE / sum(r.reviews) AS avg_rating
FROM venues v LEFT JOIN vc USING (venue_id) LEFT JOIN b USING (venue_id) LEFT JOIN r USING (venue_id)
GROUP BY v.is_featured
