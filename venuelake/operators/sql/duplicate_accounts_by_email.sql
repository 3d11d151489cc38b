WITH k AS (
  SELECT user_id, created_at, lower(regexp_replace(email, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS email_key
  FROM users
)
SELECT email_key, CAST(count(*) AS BIGINT) AS accounts, list_sort(list(user_id)) AS user_ids,
       arg_min(user_id, (created_at, user_id)) AS keep_user_id
FROM k WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING count(*) >= 2
