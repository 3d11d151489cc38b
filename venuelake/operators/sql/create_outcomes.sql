-- Outcome of every create request of venue_changes against the stored catalogue.
WITH c AS (SELECT * FROM venue_changes WHERE action = 'create'),
chk AS (
  SELECT *, CASE WHEN caller_id IS NULL THEN 'no_caller'
                 WHEN caller_id NOT IN (SELECT user_id FROM users) THEN 'unknown_caller'
                 WHEN name IS NULL OR regexp_full_match(name, '[[:space:]\pZ\x85]*') THEN 'missing_name'
                 WHEN venue_id IN (SELECT venue_id FROM venues) THEN 'exists' END AS k
  FROM c
), firsts AS (
  SELECT request_id, row_number() OVER (PARTITION BY venue_id ORDER BY received_at, request_id) AS rn
  FROM chk WHERE k IS NULL
)
SELECT chk.*, coalesce(k, CASE WHEN rn = 1 THEN 'created' ELSE 'repeated' END) AS outcome
FROM chk LEFT JOIN firsts USING (request_id)
