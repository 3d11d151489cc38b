-- Views with a visitor key and session number (30 minutes of inactivity split sessions).
WITH v AS (
  SELECT *, CASE WHEN user_id IS NOT NULL THEN 'u' || CAST(user_id AS VARCHAR)
                 WHEN session_id IS NOT NULL AND session_id <> '' THEN 's' || session_id END AS visitor
  FROM (__PAGE_VIEWS__)
), g AS (
  SELECT *, lag(ts) OVER (PARTITION BY visitor ORDER BY ts, view_id) AS prev FROM v WHERE visitor IS NOT NULL
)
SELECT *, CAST(sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
               OVER (PARTITION BY visitor ORDER BY ts, view_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no
FROM g
