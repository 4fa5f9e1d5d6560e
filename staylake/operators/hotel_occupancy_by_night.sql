-- Rooms occupied by confirmed stays per hotel and night (the room's own hotel), against rooms owned.
WITH b AS (SELECT *, row_number() OVER () AS _rn FROM bookings),
bp AS (
  SELECT *,
    CASE WHEN regexp_full_match(checkin_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(checkin_date, '%Y-%m-%d') AS DATE) END AS d_in,
    CASE WHEN regexp_full_match(checkout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(checkout_date, '%Y-%m-%d') AS DATE) END AS d_out
  FROM b
),
cb AS (
  SELECT room_id, status,
         CASE WHEN d_in > d_out THEN d_out ELSE d_in END AS checkin_date,
         CASE WHEN d_in > d_out THEN d_in ELSE d_out END AS checkout_date
  FROM bp
),
r AS (SELECT *, row_number() OVER () AS _rn FROM rooms),
cr AS (
  SELECT room_id, hotel_id FROM r
  QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY _rn) = 1
),
owned AS (SELECT hotel_id, count(*) AS rooms FROM cr GROUP BY 1),
nights AS (
  SELECT DISTINCT cr.hotel_id, CAST(n.night AS DATE) AS night, cb.room_id
  FROM cb JOIN cr ON cb.room_id = cr.room_id,
       LATERAL (SELECT unnest(range(cb.checkin_date, cb.checkout_date, INTERVAL 1 DAY)) AS night) n
  WHERE cb.status = 'confirmed' AND cb.checkout_date > cb.checkin_date
)
SELECT n.hotel_id, n.night, CAST(count(*) AS BIGINT) AS occupied_rooms, CAST(any_value(o.rooms) AS BIGINT) AS rooms,
       CAST(count(*) AS DOUBLE) * 100.0 / any_value(o.rooms) AS occupancy_pct
FROM nights n JOIN owned o ON n.hotel_id = o.hotel_id
GROUP BY n.hotel_id, n.night
ORDER BY 1, 2
