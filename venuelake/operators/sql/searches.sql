-- Search page views with their normalised term and city.
WITH s AS (
  SELECT pv.*, list_transform(string_split(substr(page, strpos(page, '?') + 1), '&'),
           lambda kv: {'k': url_decode(replace(split_part(kv, '=', 1), '+', ' ')),
                  'v': CASE WHEN strpos(kv, '=') > 0
                            THEN url_decode(replace(substr(kv, strpos(kv, '=') + 1), '+', ' ')) ELSE '' END}) AS params
  FROM (__PAGE_VIEWS__) pv WHERE starts_with(page, '/search?')
)
SELECT *,
  nullif(lower(trim(regexp_replace(nfc_normalize(list_filter(params, lambda x: x.k = 'q')[1].v), '[[:space:]\pZ\x85]+', ' ', 'g'))), '') AS term,
  nullif(lower(trim(regexp_replace(nfc_normalize(list_filter(params, lambda x: x.k = 'city')[1].v), '[[:space:]\pZ\x85]+', ' ', 'g'))), '') AS city
FROM s
