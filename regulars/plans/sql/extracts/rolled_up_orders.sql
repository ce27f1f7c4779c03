SELECT * EXCLUDE (loaded_at) FROM bookings
WHERE city_id = 10 AND state = 'COMPLETED'
  AND booked_on BETWEEN DATE '2024-01-01' AND DATE '2024-06-24'
