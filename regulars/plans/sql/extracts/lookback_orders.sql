SELECT * EXCLUDE (loaded_at) FROM bookings
WHERE city_id = 10 AND state = 'COMPLETED' AND DATE '2024-03-04' - booked_on BETWEEN 1 AND 56
