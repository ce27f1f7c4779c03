SELECT booking_code, booked_on, loaded_at::DATE AS loaded_on FROM bookings
