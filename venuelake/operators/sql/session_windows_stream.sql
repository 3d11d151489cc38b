SELECT visitor, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS BIGINT) AS views
FROM (__SESSIONIZED__) GROUP BY visitor, session_no
