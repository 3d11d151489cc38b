SELECT venue_id, event_date, CAST(count(*) AS BIGINT) AS bookings,
       list_sort(list(booking_id)) AS booking_ids, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       min(created_at) AS first_created_at
FROM bookings
WHERE status IN ('confirmed', 'completed') AND venue_id IN (SELECT venue_id FROM venues)
GROUP BY venue_id, event_date HAVING count(*) >= 2
