SELECT customer_id, booking_code, booked_on, city_id, state, listings
FROM bookings
JOIN (SELECT *, count(*) AS listings FROM first_orders GROUP BY customer_id, booking_code)
    USING (customer_id, booking_code)
