SELECT user_id, CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(*) FILTER (WHERE endpoint = 'venues.dashboard') AS BIGINT) AS dashboard_requests,
       CAST(count(*) FILTER (WHERE endpoint = 'venues.mine') AS BIGINT) AS mine_requests,
       CAST(count(*) FILTER (WHERE endpoint = 'venues.create') AS BIGINT) AS create_requests,
       CAST(count(*) FILTER (WHERE endpoint = 'venues.update') AS BIGINT) AS update_requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS failed_requests,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM (__API_LABELS__) WHERE user_id IS NOT NULL GROUP BY user_id
