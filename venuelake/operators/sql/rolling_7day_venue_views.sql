WITH d AS (SELECT venue_id, day, count(*) AS views FROM (__CREDITED_VIEWS__) GROUP BY venue_id, day)
SELECT a.venue_id, a.day, CAST(a.views AS BIGINT) AS views, CAST(sum(b.views) AS BIGINT) AS views_7d,
       CAST(count(*) AS INTEGER) AS active_days_7d
FROM d a JOIN d b ON a.venue_id = b.venue_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.venue_id, a.day, a.views
