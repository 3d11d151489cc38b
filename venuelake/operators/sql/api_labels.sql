-- The request log, one row per request id, with the endpoint the routers dispatch to.
WITH r AS (SELECT DISTINCT * FROM api_requests),
p AS (
  SELECT *, split_part(uri, '?', 1) AS path FROM r
), s AS (
  SELECT *,
         split_part(trim(replace(path, '/api/analytics/', ''), '/'), '/', 1) AS a_seg,
         split_part(trim(replace(path, '/api', ''), '/'), '/', 1) AS a,
         split_part(trim(replace(path, '/api', ''), '/'), '/', 2) AS b
  FROM p
), n AS (
  SELECT *,
    regexp_full_match(b, '[ \t\n\r\x0B\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS numeric_b
  FROM s
)
SELECT request_id, ts, service, method, uri, status, duration_ms, user_id, provider, has_code,
  CASE WHEN method = 'OPTIONS' THEN 'preflight'
       WHEN service = 'social' THEN CASE method WHEN 'GET' THEN 'social.start' WHEN 'POST' THEN 'social.callback'
                                    ELSE 'method_not_allowed' END
       WHEN service = 'analytics' THEN
         CASE WHEN method = 'GET' THEN CASE a_seg WHEN 'platform' THEN 'analytics.platform'
                                      WHEN 'popular-venues' THEN 'analytics.popular' ELSE 'not_found' END
              WHEN method = 'POST' THEN CASE WHEN a_seg = 'page-view' THEN 'analytics.page_view' ELSE 'not_found' END
              ELSE 'method_not_allowed' END
       WHEN service = 'main' THEN
         CASE WHEN a = 'auth' THEN
                CASE WHEN b IN ('login', 'register', 'logout')
                     THEN CASE WHEN method = 'POST' THEN 'auth.' || b ELSE 'method_not_allowed' END
                     ELSE 'not_found' END
              WHEN a = 'venues' THEN
                CASE WHEN b = '' THEN CASE method WHEN 'GET' THEN 'venues.list' WHEN 'POST' THEN 'venues.create'
                                      ELSE 'method_not_allowed' END
                     WHEN b = 'featured' THEN CASE WHEN method = 'GET' THEN 'venues.featured' ELSE 'method_not_allowed' END
                     WHEN b = 'my-venue' THEN CASE WHEN method = 'GET' THEN 'venues.mine' ELSE 'method_not_allowed' END
                     WHEN b = 'dashboard-stats' THEN CASE WHEN method = 'GET' THEN 'venues.dashboard' ELSE 'method_not_allowed' END
                     WHEN numeric_b THEN CASE method WHEN 'GET' THEN 'venues.get' WHEN 'PUT' THEN 'venues.update'
                                         ELSE 'method_not_allowed' END
                     ELSE 'not_found' END
              ELSE 'not_found' END
       ELSE 'not_found' END AS endpoint
FROM n
