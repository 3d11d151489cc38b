WITH searches AS (SELECT DISTINCT term, city FROM (__SEARCHES__) WHERE term IS NOT NULL),
words AS (
  SELECT DISTINCT term, city, unnest(regexp_extract_all(nfc_normalize(lower(term)), '[\pL\pM\pN]+')) AS word FROM searches
), scored AS (
  SELECT w.term, w.city, i.venue_id, round(sum(i.weight), 6) AS score
  FROM words w JOIN (__VENUE_SEARCH_INDEX__) i ON i.word = w.word JOIN (__CITY_KEYS__) v ON v.venue_id = i.venue_id
  WHERE w.city IS NULL OR v.city_key = w.city GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY term, city ORDER BY score DESC, venue_id) AS rank,
         count(*) OVER (PARTITION BY term, city) AS matches
  FROM scored
)
SELECT s.term, s.city, CAST(r.rank AS INTEGER) AS rank, r.venue_id, r.score, CAST(coalesce(r.matches, 0) AS BIGINT) AS matches
FROM searches s LEFT JOIN ranked r ON r.term = s.term AND r.city IS NOT DISTINCT FROM s.city AND r.rank <= 10
