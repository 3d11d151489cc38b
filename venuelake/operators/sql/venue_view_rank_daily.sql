WITH d AS (SELECT venue_id, day, count(*) AS views FROM (__CREDITED_VIEWS__) GROUP BY venue_id, day),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY views DESC) AS INTEGER) AS rank FROM d)
SELECT a.day, a.venue_id, CAST(a.views AS BIGINT) AS views, a.rank, p.rank AS prev_rank
FROM r a LEFT JOIN r p ON p.venue_id = a.venue_id AND p.day = a.day - 1
WHERE a.rank <= 10
