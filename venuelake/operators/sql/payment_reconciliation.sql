SELECT * FROM (
  SELECT booking_id, status,
         CASE WHEN status = 'pending' AND payment IS NOT NULL THEN 'paid_but_pending'
              WHEN status IN ('confirmed', 'completed') AND payment IS NULL THEN 'unpaid_but_realised'
              WHEN amount IS NULL AND status <> 'pending' THEN 'missing_amount'
              WHEN payment.paid_at < created_at THEN 'paid_before_booking'
              WHEN payment IS NOT NULL AND payment.fee IS NULL THEN 'missing_fee' END AS issue
  FROM bookings) WHERE issue IS NOT NULL
