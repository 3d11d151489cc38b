WITH page_views AS (__PAGE_VIEWS__),
owners AS (SELECT user_id AS owner_id FROM users WHERE role = 'owner'),
first_venue AS (SELECT owner_id, min(venue_id) AS venue_id FROM venues GROUP BY owner_id),
v AS (
  SELECT TRY_CAST(regexp_extract(page, '^/venues/([0-9]+)$', 1) AS BIGINT) AS venue_id, user_id, session_id
  FROM page_views WHERE regexp_full_match(page, '/venues/[0-9]+')
), vf AS (
  SELECT venue_id, count(*) AS view_count, count(DISTINCT user_id) AS unique_users,
         count(DISTINCT session_id) AS unique_sessions FROM v GROUP BY venue_id
), bf AS (SELECT venue_id, count(*) AS booking_count, sum(amount) AS revenue FROM bookings GROUP BY venue_id),
rf AS (SELECT venue_id, count(*) AS review_count, avg(rating::DOUBLE) AS avg_rating FROM reviews GROUP BY venue_id)
SELECT o.owner_id, f.venue_id IS NOT NULL AS success,
       CASE WHEN f.venue_id IS NULL THEN 'no_venue' END AS message,
       f.venue_id,
       CASE WHEN f.venue_id IS NOT NULL THEN CAST(coalesce(view_count, 0) AS BIGINT) END AS view_count,
       CASE WHEN f.venue_id IS NOT NULL THEN CAST(coalesce(unique_users, 0) AS BIGINT) END AS unique_users,
       CASE WHEN f.venue_id IS NOT NULL THEN CAST(coalesce(unique_sessions, 0) AS BIGINT) END AS unique_sessions,
       CASE WHEN f.venue_id IS NOT NULL THEN CAST(coalesce(booking_count, 0) AS BIGINT) END AS booking_count,
       CASE WHEN f.venue_id IS NOT NULL THEN CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) END AS revenue,
       CASE WHEN f.venue_id IS NOT NULL THEN CAST(coalesce(review_count, 0) AS BIGINT) END AS review_count,
       avg_rating
FROM owners o LEFT JOIN first_venue f USING (owner_id)
LEFT JOIN vf ON vf.venue_id = f.venue_id LEFT JOIN bf ON bf.venue_id = f.venue_id
LEFT JOIN rf ON rf.venue_id = f.venue_id
