WITH l AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, endpoint, duration_ms AS d FROM (__API_LABELS__)),
c AS (SELECT day, endpoint, d, count(*) AS k FROM l GROUP BY 1, 2, 3),
r AS (SELECT *, sum(k) OVER (PARTITION BY day, endpoint ORDER BY d) AS cum,
             sum(k) OVER (PARTITION BY day, endpoint) AS n FROM c)
SELECT day, endpoint, CAST(sum(k) AS BIGINT) AS request_count,
       CAST(min(d) FILTER (WHERE cum * 100 >= 50 * n) AS INTEGER) AS p50_ms,
       CAST(min(d) FILTER (WHERE cum * 100 >= 95 * n) AS INTEGER) AS p95_ms,
       CAST(min(d) FILTER (WHERE cum * 100 >= 99 * n) AS INTEGER) AS p99_ms,
       CAST(max(d) AS INTEGER) AS max_ms
FROM r GROUP BY day, endpoint
