WITH v AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM (__PAGE_VIEWS__)),
f AS (SELECT user_id, min(day) AS first_day FROM v WHERE user_id IS NOT NULL GROUP BY user_id),
n AS (SELECT first_day AS day, count(*) AS new_users FROM f GROUP BY first_day)
SELECT v.day, CAST(count(DISTINCT v.user_id) AS BIGINT) AS signed_in,
       CAST(coalesce(any_value(n.new_users), 0) AS BIGINT) AS new_users,
       CAST(count(DISTINCT v.user_id) - coalesce(any_value(n.new_users), 0) AS BIGINT) AS returning_users,
       CAST(count(DISTINCT v.session_id) FILTER (WHERE v.user_id IS NULL AND v.session_id <> '') AS BIGINT) AS anonymous_sessions,
       CAST(count(*) AS BIGINT) AS views
FROM v LEFT JOIN n USING (day) GROUP BY v.day
