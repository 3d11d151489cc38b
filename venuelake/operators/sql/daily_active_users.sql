WITH a AS (SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM (__PAGE_VIEWS__) WHERE user_id IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT cal.day,
       CAST(count(DISTINCT a.user_id) FILTER (WHERE a.day = cal.day) AS BIGINT) AS dau,
       CAST(count(DISTINCT a.user_id) FILTER (WHERE a.day > cal.day - 7) AS BIGINT) AS wau,
       CAST(count(DISTINCT a.user_id) AS BIGINT) AS mau
FROM cal LEFT JOIN a ON a.day BETWEEN cal.day - 29 AND cal.day
GROUP BY cal.day
