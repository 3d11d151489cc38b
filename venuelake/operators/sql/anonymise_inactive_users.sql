WITH used AS (
  SELECT user_id FROM (__PAGE_VIEWS__) WHERE ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  UNION SELECT user_id FROM api_requests WHERE ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  UNION SELECT user_id FROM bookings WHERE created_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  UNION SELECT user_id FROM reviews WHERE created_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  UNION SELECT owner_id FROM venues
), marked AS (
  SELECT u.*, u.created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
              AND NOT EXISTS (SELECT 1 FROM used WHERE used.user_id = u.user_id) AS anonymised
  FROM users u
)
SELECT user_id, CASE WHEN NOT anonymised THEN email END AS email, CASE WHEN NOT anonymised THEN full_name END AS full_name,
       auth_provider, role, CASE WHEN NOT anonymised THEN city END AS city, created_at, anonymised
FROM marked
