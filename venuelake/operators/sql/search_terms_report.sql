SELECT term, city, CAST(count(*) AS BIGINT) AS searches, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM (__SEARCHES__) GROUP BY term, city
