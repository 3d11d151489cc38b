SELECT r.venue_id, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(b.booking_id) AS BIGINT) AS verified,
       CAST(count(*) - count(b.booking_id) AS BIGINT) AS unverified,
       count(b.booking_id)::DOUBLE / count(*) AS verified_share
FROM reviews r
LEFT JOIN bookings b ON b.booking_id = r.booking_id AND b.venue_id = r.venue_id AND b.user_id = r.user_id
WHERE r.venue_id IN (SELECT venue_id FROM venues)
GROUP BY r.venue_id
