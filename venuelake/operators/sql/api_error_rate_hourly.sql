SELECT date_trunc('hour', ts) AS hour, service, CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
       CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599))::DOUBLE / count(*) AS error_rate
FROM (SELECT DISTINCT * FROM api_requests) GROUP BY 1, 2
