WITH p AS (SELECT booking_id, min(changed_at) AS pending_since FROM booking_status_changes WHERE status = 'pending' GROUP BY booking_id),
w AS (
  SELECT p.booking_id, p.pending_since, min(c.changed_at) AS answered_at
  FROM p LEFT JOIN booking_status_changes c ON c.booking_id = p.booking_id AND c.status <> 'pending' AND c.changed_at >= p.pending_since
  GROUP BY ALL
)
SELECT w.booking_id, b.venue_id, v.owner_id, w.pending_since, w.answered_at
FROM w JOIN bookings b USING (booking_id) LEFT JOIN venues v ON v.venue_id = b.venue_id
WHERE (answered_at IS NULL OR answered_at > pending_since + INTERVAL 48 HOURS)
  AND pending_since + INTERVAL 48 HOURS < (SELECT max(changed_at) FROM booking_status_changes)
