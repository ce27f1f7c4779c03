SELECT * EXCLUDE (loaded_at) FROM bookings
WHERE city_id = 10 AND state = 'COMPLETED' AND booked_on IS NOT NULL
