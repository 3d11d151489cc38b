WITH p AS (
  SELECT pv.page, list_transform(string_split(substr(page, strpos(page, '?') + 1), '&'),
           lambda kv: {'k': split_part(kv, '=', 1),
                  'v': CASE WHEN strpos(kv, '=') > 0
                            THEN url_decode(substr(kv, strpos(kv, '=') + 1)) ELSE '' END}) AS params
  FROM (__PAGE_VIEWS__) pv WHERE strpos(page, '?') > 0
), t AS (
  SELECT page, lower(coalesce(list_filter(params, lambda x: x.k = 'utm_source')[1].v, list_filter(params, lambda x: x.k = 'ref')[1].v)) AS source,
         lower(list_filter(params, lambda x: x.k = 'utm_medium')[1].v) AS medium
  FROM p
)
SELECT source, medium, CAST(count(*) AS BIGINT) AS view_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(split_part(page, '?', 1), '/venues/[0-9]+')) AS BIGINT) AS venue_views
FROM t WHERE source IS NOT NULL GROUP BY source, medium
