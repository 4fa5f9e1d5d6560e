-- Raw payments whose booking_id is null or names no raw booking.
SELECT payment_id, booking_id, status, amount
FROM payments p
WHERE p.booking_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = p.booking_id)
