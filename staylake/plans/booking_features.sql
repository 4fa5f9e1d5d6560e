-- Stay, calendar, season, lead-time and per-night price features of every mart row.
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
         status, source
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
r AS (SELECT *, row_number() OVER () AS _rn FROM rooms),
cr AS (
  SELECT room_id, room_type_code, room_type_desc, max_occupancy FROM r
  QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY _rn) = 1
),
ch AS (SELECT hotel_id, hotel_name, stars, country AS hotel_country FROM hotels WHERE country IS DISTINCT FROM 'XX'),
mart AS (
  SELECT x.booking_id, x.customer_id, x.hotel_id, x.room_id, x.created_at, x.checkin_date, x.checkout_date,
         x.nights, x.currency, x.total_amount, x.status, x.source,
         cr.room_type_code, cr.room_type_desc, cr.max_occupancy, ch.hotel_name, ch.stars, ch.hotel_country,
         cc.first_name, cc.last_name, cc.email, cc.country AS customer_country, cc.gdpr_optin
  FROM cb x JOIN cr ON x.room_id = cr.room_id JOIN ch ON x.hotel_id = ch.hotel_id
  JOIN cc ON x.customer_id = cc.customer_id
),
feat AS (
  SELECT booking_id, customer_id, hotel_id, room_id, status, nights, total_amount, room_type_desc,
         max_occupancy, stars, hotel_country,
         CAST(checkout_date - checkin_date AS INTEGER) AS duration_of_stay,
         CAST(month(checkin_date) AS INTEGER) AS booking_month,
         CAST(quarter(checkin_date) AS INTEGER) AS booking_quarter,
         CAST(isodow(checkin_date) - 1 AS INTEGER) AS day_of_week_checkin,
         CASE WHEN isodow(checkin_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN month(checkin_date) IN (12, 1, 2) THEN 'Winter'
              WHEN month(checkin_date) IN (3, 4, 5) THEN 'Spring'
              WHEN month(checkin_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
         CAST(checkin_date - created_at AS INTEGER) AS days_in_advance,
         CASE WHEN checkout_date - checkin_date <> 0
              THEN CAST(total_amount AS DOUBLE) / CAST(checkout_date - checkin_date AS DOUBLE) END AS price_per_night
  FROM mart
),
tr AS (
  SELECT * FROM feat
  WHERE total_amount IS NOT NULL AND duration_of_stay IS NOT NULL AND max_occupancy IS NOT NULL
    AND duration_of_stay > 0 AND total_amount > 0 AND days_in_advance >= 0
),
qs AS (
  SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS q3 FROM tr
),
iqr AS (
  SELECT tr.* FROM tr, qs
  WHERE CAST(tr.total_amount AS DOUBLE) >= qs.q1 - 1.5 * (qs.q3 - qs.q1)
    AND CAST(tr.total_amount AS DOUBLE) <= qs.q3 + 1.5 * (qs.q3 - qs.q1)
)
SELECT * FROM feat
