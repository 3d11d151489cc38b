SELECT view_id, ts, CAST(timezone('UTC', ts) AS DATE) AS day, page, user_id, session_id
FROM (__PAGE_VIEWS__)
WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
