SELECT * FROM (
  SELECT time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, service, CAST(count(*) AS BIGINT) AS requests,
         CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
         (count(*) FILTER (WHERE status BETWEEN 500 AND 599))::DOUBLE / count(*) AS error_rate
  FROM (SELECT DISTINCT * FROM api_requests) GROUP BY 1, 2)
WHERE requests >= 20 AND error_rate > 0.05
