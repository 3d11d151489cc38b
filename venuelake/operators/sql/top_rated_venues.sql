WITH r AS (SELECT * FROM reviews WHERE venue_id IN (SELECT venue_id FROM venues)),
c AS (SELECT avg(rating::DOUBLE) AS c FROM r),
per AS (SELECT venue_id, count(*) AS n, sum(rating) AS s FROM r GROUP BY venue_id HAVING count(*) >= 5),
scored AS (SELECT venue_id, n, s::DOUBLE / n AS avg_rating, (s + 10 * c.c) / (n + 10) AS score FROM per, c)
SELECT CAST(row_number() OVER (ORDER BY score DESC, venue_id) AS INTEGER) AS rank, venue_id,
       CAST(n AS BIGINT) AS reviews, avg_rating, score
FROM scored ORDER BY score DESC, venue_id LIMIT 20
