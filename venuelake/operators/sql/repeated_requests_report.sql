SELECT 'page_view_requests' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT request_id) AS BIGINT) AS distinct_ids,
       CAST(count(*) - count(DISTINCT request_id) AS BIGINT) AS extra_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM page_view_requests)) AS BIGINT) AS exact_copies,
       CAST((SELECT count(*) FROM (SELECT request_id FROM page_view_requests GROUP BY request_id
                                   HAVING count(DISTINCT received_at) >= 2)) AS BIGINT) AS redelivered_ids
FROM page_view_requests
UNION ALL
SELECT 'api_requests', CAST(count(*) AS BIGINT), CAST(count(DISTINCT request_id) AS BIGINT),
       CAST(count(*) - count(DISTINCT request_id) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api_requests)) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT request_id FROM api_requests GROUP BY request_id
                                   HAVING count(DISTINCT ts) >= 2)) AS BIGINT)
FROM api_requests
