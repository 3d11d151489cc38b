WITH existing AS (
  SELECT DISTINCT lower(regexp_replace(email, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS e
  FROM users WHERE email IS NOT NULL
), r AS (
  SELECT *, lower(regexp_replace(email, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS email_normalised
  FROM registrations
), c AS (
  SELECT *, CASE WHEN email_normalised IS NULL OR email_normalised = '' THEN 'missing_email'
                 WHEN NOT regexp_full_match(email_normalised, '[^@[:space:]\pZ\x85]+@[^@[:space:]\pZ\x85]+') THEN 'invalid_email'
                 WHEN email_normalised IN (SELECT e FROM existing) THEN 'already_registered' END AS chk
  FROM r
), firsts AS (
  SELECT request_id, row_number() OVER (PARTITION BY email_normalised ORDER BY received_at, request_id) AS rn
  FROM c WHERE chk IS NULL
)
SELECT c.request_id, c.user_id, c.email_normalised,
       coalesce(chk, CASE WHEN rn = 1 THEN 'registered' ELSE 'repeated' END) AS outcome
FROM c LEFT JOIN firsts USING (request_id)
