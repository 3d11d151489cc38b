-- Outcome of every update request against the catalogue after the batch's creates.
WITH catalogue AS (
  SELECT venue_id, owner_id FROM venues
  UNION ALL SELECT venue_id, caller_id FROM (__CREATE_OUTCOMES__) WHERE outcome = 'created'
), u AS (
  SELECT request_id, received_at, action, venue_id, caller_id,
         CASE WHEN name IS NULL OR regexp_full_match(name, '[[:space:]\pZ\x85]*') THEN NULL ELSE name END AS name,
         city, category, capacity, price_per_hour, description
  FROM venue_changes WHERE action = 'update'
)
SELECT u.*, CASE WHEN u.caller_id IS NULL THEN 'no_caller'
                 WHEN c.venue_id IS NULL THEN 'unknown_venue'
                 WHEN u.caller_id IS DISTINCT FROM c.owner_id THEN 'not_owner'
                 WHEN u.name IS NULL AND u.city IS NULL AND u.category IS NULL AND u.capacity IS NULL
                      AND u.price_per_hour IS NULL AND u.description IS NULL THEN 'empty_patch'
                 ELSE 'applied' END AS outcome
FROM u LEFT JOIN catalogue c USING (venue_id)
