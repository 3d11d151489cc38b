SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
       upper(trim(currency)) AS currency_code, status,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount,
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS missing_amount,
       CAST(sum(guests) AS BIGINT) AS guests
FROM bookings GROUP BY 1, 2, 3
