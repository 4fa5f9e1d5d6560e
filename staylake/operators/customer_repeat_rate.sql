-- Repeat customers: current bookings joined with their customer first, then counted per customer and year.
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
people AS (SELECT customer_id, country FROM (SELECT *, row_number() OVER () AS _rn FROM customers)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _rn) = 1),
counted AS (
  SELECT year(first_day) AS year, country, l.customer_id, count(*) AS n
  FROM latest l JOIN people p ON l.customer_id = p.customer_id
  WHERE status IS DISTINCT FROM 'cancelled' AND first_day IS NOT NULL AND country IS NOT NULL
  GROUP BY ALL
)
SELECT year, country, count(*) AS customers, count(*) FILTER (n > 1) AS repeat_customers,
       count(*) FILTER (n > 1) / count(*) AS repeat_rate
FROM counted GROUP BY year, country
