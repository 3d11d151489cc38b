WITH s AS (
  SELECT s.*, ve.venue_id AS credited_venue FROM (__SESSIONIZED__) s
  LEFT JOIN venues ve ON regexp_full_match(s.page, '/venues/[0-9]+')
       AND ve.venue_id = TRY_CAST(regexp_extract(s.page, '^/venues/([0-9]+)$', 1) AS BIGINT)
)
SELECT visitor, session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000) AS BIGINT) AS duration_s,
       CAST(count(*) AS BIGINT) AS views, CAST(count(credited_venue) AS BIGINT) AS venue_views,
       CAST(count(DISTINCT credited_venue) AS BIGINT) AS distinct_venues,
       arg_min(page, (ts, view_id)) AS landing_page, arg_max(page, (ts, view_id)) AS exit_page,
       count(*) = 1 AS is_bounce
FROM s GROUP BY visitor, session_no
