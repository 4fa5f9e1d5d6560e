-- Silver bookings: ISO dates parsed (anything else null), inverted stays swapped,
-- negative amounts and invalid currencies nulled; every row kept.
WITH b AS (SELECT *, row_number() OVER () AS _rn FROM bookings),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(created_at, '%Y-%m-%d') AS DATE) END AS d_created,
    CASE WHEN regexp_full_match(checkin_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(checkin_date, '%Y-%m-%d') AS DATE) END AS d_in,
    CASE WHEN regexp_full_match(checkout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(checkout_date, '%Y-%m-%d') AS DATE) END AS d_out
  FROM b
)
SELECT booking_id, customer_id, hotel_id, room_id,
       d_created AS created_at,
       CASE WHEN d_in > d_out THEN d_out ELSE d_in END AS checkin_date,
       CASE WHEN d_in > d_out THEN d_in ELSE d_out END AS checkout_date,
       nights,
       CASE WHEN currency IN ('EUR', 'USD', 'GBP') THEN currency END AS currency,
       CASE WHEN total_amount >= 0 THEN total_amount END AS total_amount,
       status, source
FROM p
