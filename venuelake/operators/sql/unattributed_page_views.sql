WITH v AS (
  SELECT page,
         CASE WHEN regexp_full_match(page, '/venues/[0-9]+') THEN TRY_CAST(substr(page, 9) AS BIGINT) END AS exact_id,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(page), '^https?://[^/]*', ''), '[?#].*$', ''), '/+$', ''), '/reviews$', '') AS lenient
  FROM (__PAGE_VIEWS__)
), w AS (
  SELECT *, CASE WHEN regexp_full_match(lenient, '/venues/[0-9]+') THEN TRY_CAST(substr(lenient, 9) AS BIGINT) END AS lenient_id
  FROM v
), r AS (
  SELECT CASE WHEN page = '' THEN 'empty'
              WHEN exact_id IS NOT NULL THEN 'unknown_venue'
              WHEN lenient_id IN (SELECT venue_id FROM venues) THEN 'variant'
              ELSE 'other' END AS reason, lenient_id
  FROM w WHERE exact_id IS NULL OR exact_id NOT IN (SELECT venue_id FROM venues)
)
SELECT reason, CASE WHEN reason = 'variant' THEN lenient_id END AS venue_id, CAST(count(*) AS BIGINT) AS view_count
FROM r GROUP BY 1, 2
