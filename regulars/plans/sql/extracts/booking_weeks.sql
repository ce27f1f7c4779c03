SELECT booking_code, booked_on, week FROM priced
