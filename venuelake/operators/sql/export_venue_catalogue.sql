SELECT v.venue_id, v.name, s.city_clean AS city, v.category, v.capacity, v.price_per_hour, v.is_featured,
       v.amenities, v.description
FROM venues v JOIN (__STANDARDIZE_VENUE_CITIES__) s USING (venue_id)
