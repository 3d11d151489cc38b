WITH pv AS (SELECT * FROM (__PAGE_VIEWS__)), p AS (
  SELECT *, list_transform(string_split(substr(page, strpos(page, '?') + 1), '&'),
           lambda kv: {'k': split_part(kv, '=', 1),
                  'v': CASE WHEN strpos(kv, '=') > 0 THEN url_decode(substr(kv, strpos(kv, '=') + 1)) ELSE '' END}) AS params
  FROM pv WHERE strpos(page, '?') > 0
), t AS (
  SELECT view_id, ts, user_id, session_id,
         lower(coalesce(list_filter(params, lambda x: x.k = 'utm_source')[1].v, list_filter(params, lambda x: x.k = 'ref')[1].v)) AS source,
         lower(list_filter(params, lambda x: x.k = 'utm_medium')[1].v) AS medium
  FROM p
), members AS (SELECT DISTINCT session_id, user_id FROM pv WHERE user_id IS NOT NULL AND session_id <> ''),
touches AS (
  SELECT view_id, ts, user_id, source, medium FROM t WHERE source IS NOT NULL AND user_id IS NOT NULL
  UNION ALL
  SELECT view_id, ts, m.user_id, source, medium FROM t JOIN members m USING (session_id) WHERE source IS NOT NULL AND t.user_id IS NULL
)
SELECT b.booking_id, CAST(count(view_id) AS BIGINT) AS touches, arg_min(source, (ts, view_id)) AS first_source,
       arg_max(view_id, (ts, view_id)) AS view_id, max(ts) AS touch_at, arg_max(source, (ts, view_id)) AS source,
       max({'t': ts, 'i': view_id, 'm': medium}).m AS medium
FROM bookings b LEFT JOIN touches t ON t.user_id = b.user_id AND t.ts BETWEEN b.created_at - INTERVAL 720 HOURS AND b.created_at
GROUP BY b.booking_id
