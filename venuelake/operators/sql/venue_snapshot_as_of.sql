SELECT venue_id, arg_max(version, version) AS version, arg_max(owner_id, version) AS owner_id,
       arg_max(name, version) AS name, arg_max(city, version) AS city, arg_max(category, version) AS category,
       arg_max(capacity, version) AS capacity, arg_max(price_per_hour, version) AS price_per_hour,
       arg_max(description, version) AS description
FROM (__VENUE_HISTORY__)
WHERE valid_from IS NULL OR valid_from <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY venue_id
