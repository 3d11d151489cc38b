WITH p AS (SELECT category, city_key, price_per_hour AS price FROM (__CITY_KEYS__) WHERE price_per_hour IS NOT NULL),
c AS (SELECT category, city_key, price, count(*) AS k FROM p GROUP BY ALL),
r AS (SELECT *, sum(k) OVER (PARTITION BY category, city_key ORDER BY price) AS cum,
             sum(k) OVER (PARTITION BY category, city_key) AS n FROM c)
SELECT category, city_key, CAST(sum(k) AS BIGINT) AS venues, min(price) AS min_price,
       min(price) FILTER (WHERE cum * 100 >= 25 * n) AS p25_price,
       min(price) FILTER (WHERE cum * 100 >= 50 * n) AS p50_price,
       min(price) FILTER (WHERE cum * 100 >= 75 * n) AS p75_price,
       max(price) AS max_price
FROM r GROUP BY category, city_key
