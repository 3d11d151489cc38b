SELECT CAST(timezone('UTC', ts) AS DATE) AS day, service, endpoint, CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
       CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS server_errors
FROM (__API_LABELS__) GROUP BY 1, 2, 3
