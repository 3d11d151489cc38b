-- page_views from raw posts: one row per request id, earliest received_at.
SELECT request_id AS view_id, min(received_at) AS ts,
       arg_min(page, received_at) AS page,
       arg_min(user_id, received_at) AS user_id,
       arg_min(session_id, received_at) AS session_id
FROM (__PAGE_VIEW_POSTS__)
GROUP BY request_id
