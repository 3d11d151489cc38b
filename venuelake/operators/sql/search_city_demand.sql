WITH d AS (SELECT city AS city_key, count(*) AS searches FROM (__SEARCHES__) WHERE city IS NOT NULL GROUP BY 1),
s AS (SELECT city_key, count(*) AS venues FROM (__CITY_KEYS__) WHERE city_key IS NOT NULL GROUP BY 1)
SELECT coalesce(d.city_key, s.city_key) AS city_key, CAST(coalesce(searches, 0) AS BIGINT) AS searches,
       CAST(coalesce(venues, 0) AS BIGINT) AS venues,
       CASE WHEN venues > 0 THEN coalesce(searches, 0)::DOUBLE / venues END AS searches_per_venue
FROM d FULL JOIN s ON d.city_key = s.city_key
