SELECT venue_id, CAST(count(*) AS BIGINT) AS reviews, avg(rating::DOUBLE) AS avg_rating,
       CAST(count(*) FILTER (WHERE rating = 1) AS BIGINT) AS stars_1,
       CAST(count(*) FILTER (WHERE rating = 2) AS BIGINT) AS stars_2,
       CAST(count(*) FILTER (WHERE rating = 3) AS BIGINT) AS stars_3,
       CAST(count(*) FILTER (WHERE rating = 4) AS BIGINT) AS stars_4,
       CAST(count(*) FILTER (WHERE rating = 5) AS BIGINT) AS stars_5
FROM reviews WHERE venue_id IN (SELECT venue_id FROM venues) GROUP BY venue_id
