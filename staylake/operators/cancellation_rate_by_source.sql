-- Gold cancellation rate per channel, rounded half to even on the binary value.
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
c AS (SELECT *, row_number() OVER () AS _rn FROM customers),
cc AS (
  SELECT customer_id, first_name, last_name,
         CASE WHEN regexp_full_match(email, '[\s\pZ]*') THEN NULL ELSE email END AS email,
         country, gdpr_optin
  FROM c
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _rn) = 1
),
dr AS (
  SELECT checkin_date AS date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS gross_revenue,
         CAST(count(booking_id) AS BIGINT) AS bookings_count
  FROM cb WHERE status = 'confirmed' AND checkin_date IS NOT NULL GROUP BY 1
),
cr AS (
  SELECT source, CAST(count(booking_id) AS BIGINT) AS total_bookings,
         CAST(count_if(status = 'cancelled') AS BIGINT) AS cancelled
  FROM cb WHERE source IS NOT NULL GROUP BY 1
),
crp AS (
  SELECT source, total_bookings, cancelled,
         CASE WHEN total_bookings > 0
              THEN round_even(CAST(cancelled AS DOUBLE) / total_bookings * 100 * 100, 0) / 100
              ELSE 0.0 END AS cancellation_rate_pct
  FROM cr
),
booked AS (
  SELECT hotel_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS tb
  FROM cb WHERE hotel_id IS NOT NULL GROUP BY 1
),
bh AS (
  SELECT booking_id, hotel_id FROM cb WHERE booking_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY _rn) = 1
),
paid AS (
  SELECT bh.hotel_id, sum(p.amount) AS tp
  FROM payments p JOIN bh ON p.booking_id = bh.booking_id
  WHERE bh.hotel_id IS NOT NULL GROUP BY 1
),
col AS (
  SELECT booked.hotel_id, booked.tb AS total_bookings_value,
         CAST(coalesce(paid.tp, 0) AS DECIMAL(22,2)) AS total_payments_value,
         CASE WHEN booked.tb > 0 THEN CAST(coalesce(paid.tp, 0) AS DOUBLE) / CAST(booked.tb AS DOUBLE)
              ELSE 0.0 END AS collection_rate
  FROM booked LEFT JOIN paid ON booked.hotel_id = paid.hotel_id
),
ob AS (
  SELECT a.room_id, a.booking_id AS booking_id_1, b2.booking_id AS booking_id_2,
         greatest(a.checkin_date, b2.checkin_date) AS overlap_start,
         least(a.checkout_date, b2.checkout_date) AS overlap_end
  FROM cb a JOIN cb b2
    ON a.room_id = b2.room_id AND a.booking_id < b2.booking_id
   AND a.checkin_date < b2.checkout_date AND a.checkout_date > b2.checkin_date
),
cv AS (
  SELECT c2.customer_id, c2.first_name, c2.last_name, c2.email,
         CAST(count(x.booking_id) AS BIGINT) AS bookings_count,
         CAST(coalesce(sum(x.total_amount), 0) AS DECIMAL(22,2)) AS revenue_sum,
         CASE WHEN count(x.booking_id) > 0
              THEN CAST(coalesce(sum(x.total_amount), 0) AS DOUBLE) / count(x.booking_id) ELSE 0.0 END AS avg_ticket
  FROM cb x JOIN cc c2 ON x.customer_id = c2.customer_id
  WHERE c2.first_name IS NOT NULL AND c2.last_name IS NOT NULL AND c2.email IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT * FROM crp ORDER BY source
