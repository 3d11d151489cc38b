-- BM25 weight of every word of every venue.
WITH texts AS (
  SELECT venue_id, regexp_extract_all(nfc_normalize(lower(concat_ws(' ', name, city, category,
           array_to_string(list_filter(amenities, lambda a: a IS NOT NULL), ' '), description))), '[\pL\pM\pN]+') AS words
  FROM venues
), found AS (
  SELECT word, venue_id, count(*) AS f, any_value(len) AS len
  FROM (SELECT venue_id, len(words) AS len, unnest(words) AS word FROM texts) GROUP BY word, venue_id
)
SELECT word, venue_id, CAST(f AS BIGINT) AS occurrences,
       ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5)) * f * 2.2
         / (f + 1.2 * (0.25 + 0.75 * len / (SELECT avg(len(words)) FROM texts))) AS weight
FROM found JOIN (SELECT word, count(*) AS n FROM found GROUP BY word) USING (word)
