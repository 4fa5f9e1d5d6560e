-- Rows and raw column count of each landing table.
SELECT 'hotels' AS table_name, CAST(count(*) AS BIGINT) AS rows, 4 AS columns FROM hotels
UNION ALL SELECT 'rooms', CAST(count(*) AS BIGINT), 5 FROM rooms
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT), 6 FROM customers
UNION ALL SELECT 'bookings', CAST(count(*) AS BIGINT), 12 FROM bookings
UNION ALL SELECT 'payments', CAST(count(*) AS BIGINT), 7 FROM payments
