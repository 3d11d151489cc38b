WITH credited AS (
  SELECT booking_id, min((changed_at, change_id)) AS moment FROM booking_status_changes WHERE status = 'completed' GROUP BY booking_id
), refunded AS (
  SELECT c.booking_id, min((r.changed_at, r.change_id)) AS moment FROM credited c JOIN booking_status_changes r
    ON r.booking_id = c.booking_id AND r.status = 'refunded' AND (r.changed_at, r.change_id) > c.moment GROUP BY c.booking_id
), entries AS (
  SELECT booking_id, moment[1] AS moment, false AS back FROM credited UNION ALL SELECT booking_id, moment[1], true FROM refunded
), months AS (
  SELECT v.owner_id, upper(trim(b.currency)) AS currency_code, CAST(date_trunc('month', e.moment) AS DATE) AS month,
         count(*) FILTER (WHERE NOT back) AS completed, count(*) FILTER (WHERE back) AS refunded,
         coalesce(sum(b.amount) FILTER (WHERE NOT back), 0) AS gross, coalesce(sum(b.payment.fee) FILTER (WHERE NOT back), 0) AS fees,
         coalesce(sum(coalesce(b.amount, 0) - coalesce(b.payment.fee, 0)) FILTER (WHERE back), 0) AS taken_back
  FROM entries e JOIN bookings b USING (booking_id) JOIN venues v USING (venue_id) GROUP BY ALL
)
SELECT *, gross - fees - taken_back AS net,
       sum(gross - fees - taken_back) OVER (PARTITION BY owner_id, currency_code ORDER BY month) AS balance
FROM months
