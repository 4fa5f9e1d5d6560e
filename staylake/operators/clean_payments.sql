-- Silver payments: flags against the first landed clean booking row per booking_id,
-- invalid currencies nulled, transaction dates parsed; every row kept.
WITH b AS (SELECT *, row_number() OVER () AS _rn FROM bookings),
bp AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(created_at, '%Y-%m-%d') AS DATE) END AS d_created,
    CASE WHEN regexp_full_match(checkin_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(checkin_date, '%Y-%m-%d') AS DATE) END AS d_in,
    CASE WHEN regexp_full_match(checkout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(checkout_date, '%Y-%m-%d') AS DATE) END AS d_out
  FROM b
),
cb AS (
  SELECT booking_id, customer_id, hotel_id, room_id, d_created AS created_at,
         CASE WHEN d_in > d_out THEN d_out ELSE d_in END AS checkin_date,
         CASE WHEN d_in > d_out THEN d_in ELSE d_out END AS checkout_date,
         nights,
         CASE WHEN currency IN ('EUR', 'USD', 'GBP') THEN currency END AS currency,
         CASE WHEN total_amount >= 0 THEN total_amount END AS total_amount,
         status, source, _rn
  FROM bp
),
bt AS (
  SELECT booking_id, total_amount FROM cb WHERE booking_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY _rn) = 1
),
cp AS (
  SELECT p.payment_id, p.booking_id, p.provider, p.status, p.amount,
         CASE WHEN p.currency IN ('EUR', 'USD', 'GBP') THEN p.currency END AS currency,
         CASE WHEN regexp_full_match(p.transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p.transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
         bt.total_amount IS NULL AS dq_orphan,
         coalesce(p.amount > bt.total_amount, false) AS dq_over_amount
  FROM payments p LEFT JOIN bt ON p.booking_id = bt.booking_id
)
SELECT * FROM cp
