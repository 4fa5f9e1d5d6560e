-- Hotel figures per month: one row for every night of every current confirmed stay, then sums per month.
WITH b AS (SELECT *, row_number() OVER () AS _rn FROM bookings),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(checkin_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(checkin_date, '%Y-%m-%d') AS DATE) END AS d_in,
    CASE WHEN regexp_full_match(checkout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(checkout_date, '%Y-%m-%d') AS DATE) END AS d_out
  FROM b
),
clean AS (
  SELECT _rn, booking_id, customer_id, hotel_id, status,
         CASE WHEN d_in > d_out THEN d_out ELSE d_in END AS first_day,
         CASE WHEN d_in > d_out THEN d_in ELSE d_out END AS end_day,
         CASE WHEN total_amount >= 0 THEN CAST(total_amount AS DOUBLE) END AS amount
  FROM p
),
latest AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY _rn DESC) = 1),
stays AS (
  SELECT hotel_id, first_day, coalesce(amount, 0) AS amount, end_day - first_day AS nights
  FROM latest WHERE status = 'confirmed' AND hotel_id IS NOT NULL AND end_day > first_day
),
nights AS (
  SELECT hotel_id, first_day + CAST(unnest(range(nights)) AS INTEGER) AS night, amount / nights AS share FROM stays
),
owned AS (SELECT hotel_id, count(*) AS n FROM (SELECT * FROM (SELECT *, row_number() OVER () AS _rn FROM rooms)
  QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY _rn) = 1) GROUP BY hotel_id),
months AS (
  SELECT hotel_id, CAST(date_trunc('month', night) AS DATE) AS month, sum(share) AS revenue, count(*) AS sold FROM nights GROUP BY ALL
)
SELECT m.hotel_id, month, revenue, sold AS room_nights_sold,
       coalesce(n, 0) * day(last_day(month)) AS room_nights_available,
       revenue / sold AS adr,
       CASE WHEN coalesce(n, 0) > 0 THEN revenue / (n * day(last_day(month))) ELSE 0 END AS revpar
FROM months m LEFT JOIN owned o ON m.hotel_id = o.hotel_id
