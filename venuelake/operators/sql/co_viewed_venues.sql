WITH sv AS (
  SELECT DISTINCT s.visitor, s.session_no, ve.venue_id FROM (__SESSIONIZED__) s
  JOIN venues ve ON ve.venue_id = TRY_CAST(regexp_extract(s.page, '^/venues/([0-9]+)$', 1) AS BIGINT)
  WHERE regexp_full_match(s.page, '/venues/[0-9]+')
), pairs AS (
  SELECT a.venue_id, b.venue_id AS other_venue_id, count(*) AS sessions
  FROM sv a JOIN sv b ON a.visitor = b.visitor AND a.session_no = b.session_no AND a.venue_id <> b.venue_id
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY sessions DESC, other_venue_id) AS rank FROM pairs
)
SELECT venue_id, other_venue_id, CAST(sessions AS BIGINT) AS sessions, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 10
