SELECT * EXCLUDE (loaded_at) FROM bookings
WHERE city_id = 10 AND state = 'COMPLETED' AND booked_on - DATE '2024-03-04' BETWEEN 0 AND 6
