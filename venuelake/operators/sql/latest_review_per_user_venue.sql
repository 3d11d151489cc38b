SELECT user_id, venue_id, review_id, booking_id, rating, title, comment, created_at,
       CAST(n - 1 AS BIGINT) AS earlier_reviews
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, venue_id ORDER BY created_at DESC, review_id DESC) AS rn,
             count(*) OVER (PARTITION BY user_id, venue_id) AS n FROM reviews)
WHERE rn = 1
