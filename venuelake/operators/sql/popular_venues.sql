WITH page_views AS (__PAGE_VIEWS__),
vc AS (
  SELECT TRY_CAST(regexp_extract(page, '^/venues/([0-9]+)$', 1) AS BIGINT) AS venue_id, count(*) AS n
  FROM page_views WHERE regexp_full_match(page, '/venues/[0-9]+') GROUP BY 1
), ranked AS (
  SELECT ve.venue_id, ve.name, CAST(coalesce(n, 0) AS BIGINT) AS view_count,
         CAST(row_number() OVER (ORDER BY coalesce(n, 0) DESC, ve.venue_id) AS INTEGER) AS rank
  FROM venues ve LEFT JOIN vc USING (venue_id)
)
SELECT venue_id, name, view_count, rank FROM ranked WHERE rank <= 6
