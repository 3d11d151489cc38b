WITH page_views AS (__PAGE_VIEWS__),
v AS (
  SELECT TRY_CAST(regexp_extract(page, '^/venues/([0-9]+)$', 1) AS BIGINT) AS venue_id, user_id, session_id
  FROM page_views WHERE regexp_full_match(page, '/venues/[0-9]+')
), vf AS (
  SELECT venue_id, count(*) AS view_count, count(DISTINCT user_id) AS unique_users,
         count(DISTINCT session_id) AS unique_sessions
  FROM v GROUP BY venue_id
), bf AS (
  SELECT venue_id, count(*) AS booking_count, sum(amount) AS revenue FROM bookings GROUP BY venue_id
), rf AS (
  SELECT venue_id, count(*) AS review_count, avg(rating::DOUBLE) AS avg_rating FROM reviews GROUP BY venue_id
)
SELECT ve.venue_id,
       CAST(coalesce(view_count, 0) AS BIGINT) AS view_count,
       CAST(coalesce(unique_users, 0) AS BIGINT) AS unique_users,
       CAST(coalesce(unique_sessions, 0) AS BIGINT) AS unique_sessions,
       CAST(coalesce(booking_count, 0) AS BIGINT) AS booking_count,
       CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(coalesce(review_count, 0) AS BIGINT) AS review_count,
       avg_rating
FROM venues ve LEFT JOIN vf USING (venue_id) LEFT JOIN bf USING (venue_id) LEFT JOIN rf USING (venue_id)
