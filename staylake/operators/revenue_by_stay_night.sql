-- Revenue per night: one row for every night of every confirmed stay, then a plain sum.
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
stays AS (
  SELECT first_day, amount, CASE WHEN end_day > first_day THEN end_day - first_day ELSE 1 END AS nights
  FROM clean WHERE status = 'confirmed' AND first_day IS NOT NULL
),
nights AS (
  SELECT first_day + CAST(unnest(range(nights)) AS INTEGER) AS date, amount / nights AS share FROM stays
)
SELECT date, coalesce(sum(share), 0) AS gross_revenue, count(*) AS bookings_count
FROM nights GROUP BY date
