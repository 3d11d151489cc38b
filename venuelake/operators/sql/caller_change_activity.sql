WITH o AS (__VENUE_CHANGE_OUTCOMES__)
SELECT o.caller_id, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE o.action = 'create') AS BIGINT) AS creates,
       CAST(count(*) FILTER (WHERE o.action = 'update') AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE outcome IN ('created', 'applied')) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE outcome NOT IN ('created', 'applied')) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE outcome = 'not_owner') AS BIGINT) AS not_owner,
       min(vc.received_at) AS first_request_at, max(vc.received_at) AS last_request_at
FROM o JOIN venue_changes vc USING (request_id)
WHERE o.caller_id IS NOT NULL GROUP BY o.caller_id
