-- Primary keys: rows minus distinct non-null keys. Foreign keys: non-null values with no parent.
SELECT 'hotels' AS table_name, 'primary_key' AS constraint_name,
       CAST(count(*) - count(DISTINCT hotel_id) AS BIGINT) AS violations FROM hotels
UNION ALL SELECT 'rooms', 'primary_key', CAST(count(*) - count(DISTINCT room_id) AS BIGINT) FROM rooms
UNION ALL SELECT 'customers', 'primary_key', CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) FROM customers
UNION ALL SELECT 'bookings', 'primary_key', CAST(count(*) - count(DISTINCT booking_id) AS BIGINT) FROM bookings
UNION ALL SELECT 'payments', 'primary_key', CAST(count(*) - count(DISTINCT payment_id) AS BIGINT) FROM payments
UNION ALL SELECT 'rooms', 'foreign_key:hotel_id', CAST(count(*) AS BIGINT) FROM rooms r
  WHERE r.hotel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels h WHERE h.hotel_id = r.hotel_id)
UNION ALL SELECT 'bookings', 'foreign_key:hotel_id', CAST(count(*) AS BIGINT) FROM bookings b
  WHERE b.hotel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels h WHERE h.hotel_id = b.hotel_id)
UNION ALL SELECT 'bookings', 'foreign_key:customer_id', CAST(count(*) AS BIGINT) FROM bookings b
  WHERE b.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
UNION ALL SELECT 'bookings', 'foreign_key:room_id', CAST(count(*) AS BIGINT) FROM bookings b
  WHERE b.room_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms r WHERE r.room_id = b.room_id)
UNION ALL SELECT 'payments', 'foreign_key:booking_id', CAST(count(*) AS BIGINT) FROM payments p
  WHERE p.booking_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = p.booking_id)
