WITH u AS (SELECT user_id, created_at, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS cohort_month FROM users),
act AS (
  SELECT user_id, ts AS at FROM (__PAGE_VIEWS__) WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, created_at FROM bookings
), m AS (
  SELECT a.user_id, u.cohort_month, CAST(date_trunc('month', timezone('UTC', a.at)) AS DATE) AS month
  FROM act a JOIN u USING (user_id) WHERE a.at >= u.created_at
), g AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset,
         count(DISTINCT user_id) AS active_users
  FROM m GROUP BY 1, 2
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1)
SELECT g.cohort_month, month_offset, CAST(cohort_size AS BIGINT) AS cohort_size, CAST(active_users AS BIGINT) AS active_users,
       active_users::DOUBLE / cohort_size AS retention
FROM g JOIN sizes USING (cohort_month) WHERE month_offset >= 0
