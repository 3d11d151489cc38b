WITH c AS (
  SELECT venue_id, city AS city_raw,
         nullif(trim(regexp_replace(nfc_normalize(city), '[[:space:]\pZ\x85]+', ' ', 'g')), '') AS spelling
  FROM venues
), best AS (
  SELECT lower(spelling) AS k, arg_max(spelling, (n, -1)) AS x, max(n) AS m FROM (
    SELECT spelling, count(*) AS n FROM c WHERE spelling IS NOT NULL GROUP BY spelling) GROUP BY lower(spelling)
), canon AS (
  SELECT lower(spelling) AS k, min(spelling COLLATE "C") AS city_clean FROM (
    SELECT spelling, count(*) AS n FROM c WHERE spelling IS NOT NULL GROUP BY spelling) s
  JOIN best ON best.k = lower(s.spelling) AND s.n = best.m GROUP BY lower(spelling)
)
SELECT venue_id, city_raw, city_clean FROM c LEFT JOIN canon ON canon.k = lower(c.spelling)
