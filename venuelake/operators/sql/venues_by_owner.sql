SELECT v.owner_id, v.venue_id, v.name, v.city, v.category, v.is_featured
FROM venues v
JOIN (SELECT owner_id, min(venue_id) AS venue_id FROM venues GROUP BY owner_id) f USING (owner_id, venue_id)
WHERE v.owner_id IN (SELECT user_id FROM users WHERE role = 'owner')
