SELECT request_id, ts, CAST(timezone('UTC', ts) AS DATE) AS day, service, method, endpoint, status, duration_ms
FROM (__API_LABELS__)
