SELECT b.venue_id, b.event_date, CAST(count(*) AS BIGINT) AS bookings, CAST(sum(b.hours) AS BIGINT) AS booked_hours,
       CAST(sum(b.guests) AS BIGINT) AS total_guests, max(b.guests) AS max_guests, any_value(v.capacity) AS capacity,
       coalesce(max(b.guests) > any_value(v.capacity), false) AS over_capacity, sum(b.hours) > 24 AS over_hours
FROM bookings b JOIN venues v USING (venue_id)
WHERE b.status IN ('confirmed', 'completed')
GROUP BY b.venue_id, b.event_date
