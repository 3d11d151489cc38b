WITH page_views AS (__PAGE_VIEWS__)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM users) AS user_count,
       (SELECT CAST(count(*) AS BIGINT) FROM venues) AS venue_count,
       (SELECT CAST(count(*) AS BIGINT) FROM page_views) AS view_count,
       (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM page_views) AS unique_users,
       (SELECT CAST(count(DISTINCT session_id) AS BIGINT) FROM page_views) AS unique_sessions,
       (SELECT CAST(count(*) AS BIGINT) FROM bookings) AS booking_count,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) FROM bookings) AS revenue,
       (SELECT CAST(count(*) AS BIGINT) FROM reviews) AS review_count,
       (SELECT avg(rating::DOUBLE) FROM reviews) AS avg_rating
