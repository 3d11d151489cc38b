SELECT venue_id, date_trunc('hour', ts) AS hour_start, CAST(count(*) AS BIGINT) AS views
FROM (__CREDITED_VIEWS__) GROUP BY 1, 2
