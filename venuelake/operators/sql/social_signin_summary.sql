SELECT CASE WHEN method = 'GET' THEN 'start' ELSE 'callback' END AS stage, provider,
       CASE WHEN method = 'GET' THEN
              CASE WHEN provider IS NULL THEN 'missing_provider'
                   WHEN provider NOT IN ('google', 'facebook') THEN 'unsupported_provider' ELSE 'forwarded' END
            ELSE
              CASE WHEN provider IS NULL OR has_code IS NULL THEN 'missing_data'
                   WHEN provider NOT IN ('google', 'facebook') THEN 'unsupported_provider' ELSE 'forwarded' END
       END AS outcome,
       CAST(count(*) AS BIGINT) AS attempts
FROM (SELECT DISTINCT * FROM api_requests) WHERE service = 'social' AND method IN ('GET', 'POST')
GROUP BY 1, 2, 3
