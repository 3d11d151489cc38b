SELECT 'users' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("user_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "user_id") AS BIGINT) AS distinct_values FROM users
UNION ALL
SELECT 'users' AS table_name, 'email' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("email") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "email") AS BIGINT) AS distinct_values FROM users
UNION ALL
SELECT 'users' AS table_name, 'full_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("full_name") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "full_name") AS BIGINT) AS distinct_values FROM users
UNION ALL
SELECT 'users' AS table_name, 'auth_provider' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("auth_provider") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "auth_provider") AS BIGINT) AS distinct_values FROM users
UNION ALL
SELECT 'users' AS table_name, 'role' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("role") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "role") AS BIGINT) AS distinct_values FROM users
UNION ALL
SELECT 'users' AS table_name, 'city' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("city") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "city") AS BIGINT) AS distinct_values FROM users
UNION ALL
SELECT 'users' AS table_name, 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("created_at") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "created_at") AS BIGINT) AS distinct_values FROM users
UNION ALL
SELECT 'venues' AS table_name, 'venue_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("venue_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "venue_id") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'owner_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("owner_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "owner_id") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("name") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "name") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'city' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("city") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "city") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'address' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("address") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "address") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'category' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("category") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "category") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'capacity' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("capacity") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "capacity") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'price_per_hour' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("price_per_hour") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "price_per_hour") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'is_featured' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("is_featured") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "is_featured") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'amenities' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("amenities") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "amenities") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'description' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("description") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "description") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("created_at") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "created_at") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'venues' AS table_name, 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("updated_at") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "updated_at") AS BIGINT) AS distinct_values FROM venues
UNION ALL
SELECT 'page_view_requests' AS table_name, 'request_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("request_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "request_id") AS BIGINT) AS distinct_values FROM page_view_requests
UNION ALL
SELECT 'page_view_requests' AS table_name, 'received_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("received_at") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "received_at") AS BIGINT) AS distinct_values FROM page_view_requests
UNION ALL
SELECT 'page_view_requests' AS table_name, 'body' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("body") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "body") AS BIGINT) AS distinct_values FROM page_view_requests
UNION ALL
SELECT 'bookings' AS table_name, 'booking_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("booking_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "booking_id") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'venue_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("venue_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "venue_id") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("user_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "user_id") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("created_at") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "created_at") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'event_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("event_date") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "event_date") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'hours' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("hours") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "hours") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'guests' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("guests") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "guests") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'amount' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("amount") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "amount") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'currency' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("currency") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "currency") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("status") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "status") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'payment' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("payment") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "payment") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'note' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("note") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "note") AS BIGINT) AS distinct_values FROM bookings
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("review_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "review_id") AS BIGINT) AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'venue_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("venue_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "venue_id") AS BIGINT) AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("user_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "user_id") AS BIGINT) AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'booking_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("booking_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "booking_id") AS BIGINT) AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'rating' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("rating") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "rating") AS BIGINT) AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'title' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("title") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "title") AS BIGINT) AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'comment' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("comment") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "comment") AS BIGINT) AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("created_at") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "created_at") AS BIGINT) AS distinct_values FROM reviews
UNION ALL
SELECT 'registrations' AS table_name, 'request_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("request_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "request_id") AS BIGINT) AS distinct_values FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'received_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("received_at") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "received_at") AS BIGINT) AS distinct_values FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("user_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "user_id") AS BIGINT) AS distinct_values FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'email' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("email") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "email") AS BIGINT) AS distinct_values FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'full_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("full_name") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "full_name") AS BIGINT) AS distinct_values FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'auth_provider' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("auth_provider") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "auth_provider") AS BIGINT) AS distinct_values FROM registrations
UNION ALL
SELECT 'venue_changes' AS table_name, 'request_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("request_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "request_id") AS BIGINT) AS distinct_values FROM venue_changes
UNION ALL
SELECT 'venue_changes' AS table_name, 'received_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("received_at") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "received_at") AS BIGINT) AS distinct_values FROM venue_changes
UNION ALL
SELECT 'venue_changes' AS table_name, 'action' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("action") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "action") AS BIGINT) AS distinct_values FROM venue_changes
UNION ALL
SELECT 'venue_changes' AS table_name, 'venue_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("venue_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "venue_id") AS BIGINT) AS distinct_values FROM venue_changes
UNION ALL
SELECT 'venue_changes' AS table_name, 'caller_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("caller_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "caller_id") AS BIGINT) AS distinct_values FROM venue_changes
UNION ALL
SELECT 'venue_changes' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("name") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "name") AS BIGINT) AS distinct_values FROM venue_changes
UNION ALL
SELECT 'venue_changes' AS table_name, 'city' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("city") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "city") AS BIGINT) AS distinct_values FROM venue_changes
UNION ALL
SELECT 'venue_changes' AS table_name, 'category' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("category") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "category") AS BIGINT) AS distinct_values FROM venue_changes
UNION ALL
SELECT 'venue_changes' AS table_name, 'capacity' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("capacity") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "capacity") AS BIGINT) AS distinct_values FROM venue_changes
UNION ALL
SELECT 'venue_changes' AS table_name, 'price_per_hour' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("price_per_hour") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "price_per_hour") AS BIGINT) AS distinct_values FROM venue_changes
UNION ALL
SELECT 'venue_changes' AS table_name, 'description' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("description") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "description") AS BIGINT) AS distinct_values FROM venue_changes
UNION ALL
SELECT 'api_requests' AS table_name, 'request_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("request_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "request_id") AS BIGINT) AS distinct_values FROM api_requests
UNION ALL
SELECT 'api_requests' AS table_name, 'ts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("ts") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "ts") AS BIGINT) AS distinct_values FROM api_requests
UNION ALL
SELECT 'api_requests' AS table_name, 'service' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("service") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "service") AS BIGINT) AS distinct_values FROM api_requests
UNION ALL
SELECT 'api_requests' AS table_name, 'method' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("method") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "method") AS BIGINT) AS distinct_values FROM api_requests
UNION ALL
SELECT 'api_requests' AS table_name, 'uri' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("uri") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "uri") AS BIGINT) AS distinct_values FROM api_requests
UNION ALL
SELECT 'api_requests' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("status") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "status") AS BIGINT) AS distinct_values FROM api_requests
UNION ALL
SELECT 'api_requests' AS table_name, 'duration_ms' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("duration_ms") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "duration_ms") AS BIGINT) AS distinct_values FROM api_requests
UNION ALL
SELECT 'api_requests' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("user_id") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "user_id") AS BIGINT) AS distinct_values FROM api_requests
UNION ALL
SELECT 'api_requests' AS table_name, 'provider' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("provider") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "provider") AS BIGINT) AS distinct_values FROM api_requests
UNION ALL
SELECT 'api_requests' AS table_name, 'has_code' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("has_code") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "has_code") AS BIGINT) AS distinct_values FROM api_requests
