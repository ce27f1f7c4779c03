SELECT * FROM corrected_bookings
