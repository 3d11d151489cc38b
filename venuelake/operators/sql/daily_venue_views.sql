SELECT venue_id, day, CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT session_id) AS BIGINT) AS unique_sessions
FROM (__CREDITED_VIEWS__) GROUP BY venue_id, day
