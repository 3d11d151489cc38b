WITH o AS (SELECT r.*, x.email_normalised, x.outcome
           FROM registrations r JOIN (__REGISTRATION_OUTCOMES__) x USING (request_id))
SELECT user_id, email, full_name, auth_provider, role, city, created_at FROM users
UNION ALL
SELECT user_id, email_normalised, full_name, auth_provider, 'customer', CAST(NULL AS VARCHAR), received_at
FROM o WHERE outcome = 'registered'
