WITH pv AS (__PAGE_VIEWS__),
checks AS (
  SELECT 'venues.owner_id' AS "check", owner_id AS v, owner_id IN (SELECT user_id FROM users) AS ok FROM venues WHERE owner_id IS NOT NULL
  UNION ALL SELECT 'bookings.venue_id', venue_id, venue_id IN (SELECT venue_id FROM venues) FROM bookings WHERE venue_id IS NOT NULL
  UNION ALL SELECT 'bookings.user_id', user_id, user_id IN (SELECT user_id FROM users) FROM bookings WHERE user_id IS NOT NULL
  UNION ALL SELECT 'reviews.venue_id', venue_id, venue_id IN (SELECT venue_id FROM venues) FROM reviews WHERE venue_id IS NOT NULL
  UNION ALL SELECT 'reviews.user_id', user_id, user_id IN (SELECT user_id FROM users) FROM reviews WHERE user_id IS NOT NULL
  UNION ALL SELECT 'reviews.booking_id', booking_id, booking_id IN (SELECT booking_id FROM bookings) FROM reviews WHERE booking_id IS NOT NULL
  UNION ALL SELECT 'venue_changes.venue_id', venue_id, venue_id IN (SELECT venue_id FROM venues) FROM venue_changes WHERE action = 'update' AND venue_id IS NOT NULL
  UNION ALL SELECT 'page_views.user_id', user_id, user_id IN (SELECT user_id FROM users) FROM pv WHERE user_id IS NOT NULL
), names AS (
  SELECT * FROM (VALUES ('venues.owner_id'), ('bookings.venue_id'), ('bookings.user_id'), ('reviews.venue_id'),
                        ('reviews.user_id'), ('reviews.booking_id'), ('venue_changes.venue_id'), ('page_views.user_id')) t("check")
)
SELECT n."check", CAST(count(c.v) AS BIGINT) AS rows_checked,
       CAST(count(c.v) FILTER (WHERE NOT c.ok) AS BIGINT) AS orphans,
       CAST(count(DISTINCT c.v) FILTER (WHERE NOT c.ok) AS BIGINT) AS distinct_orphans
FROM names n LEFT JOIN checks c ON c."check" = n."check" GROUP BY n."check"
