SELECT customer_id,
       first(booking_code ORDER BY booked_on, booking_code) AS booking_code,
       min(booked_on) AS first_booked_on,
       last(booking_code ORDER BY booked_on, booking_code) AS last_booking_code,
       max(booked_on) AS last_booked_on
FROM completed WHERE customer_id IS NOT NULL GROUP BY customer_id
