WITH vc AS (
  SELECT TRY_CAST(regexp_extract(page, '^/venues/([0-9]+)$', 1) AS BIGINT) AS venue_id, count(*) AS n
  FROM (__PAGE_VIEWS__) WHERE regexp_full_match(page, '/venues/[0-9]+') GROUP BY 1
), r AS (
  SELECT c.city_key, c.venue_id, c.name, CAST(coalesce(n, 0) AS BIGINT) AS view_count,
         row_number() OVER (PARTITION BY c.city_key ORDER BY coalesce(n, 0) DESC, c.venue_id) AS rank
  FROM (__CITY_KEYS__) c LEFT JOIN vc USING (venue_id)
)
SELECT city_key, CAST(rank AS INTEGER) AS rank, venue_id, name, view_count FROM r WHERE rank <= 6
