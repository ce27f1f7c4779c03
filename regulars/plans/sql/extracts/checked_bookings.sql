SELECT * EXCLUDE (loaded_at) FROM bookings
