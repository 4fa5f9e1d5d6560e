-- Silver rooms: the first landed row per room_id.
WITH r AS (SELECT *, row_number() OVER () AS _rn FROM rooms)
SELECT room_id, hotel_id, room_type_code, room_type_desc, max_occupancy
FROM r
QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY _rn) = 1
