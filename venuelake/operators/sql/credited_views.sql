-- page_views credited to a catalogue venue under the exact '/venues/<digits>' rule, with the day.
SELECT pv.*, v.venue_id, CAST(timezone('UTC', pv.ts) AS DATE) AS day
FROM (__PAGE_VIEWS__) pv
JOIN venues v ON v.venue_id = TRY_CAST(regexp_extract(pv.page, '^/venues/([0-9]+)$', 1) AS BIGINT)
WHERE regexp_full_match(pv.page, '/venues/[0-9]+')
