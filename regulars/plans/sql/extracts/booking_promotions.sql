SELECT booking_code, promo_value, if(isfinite(promo_value) AND promo_value > 0, 'promoted', NULL) AS promotion
FROM bookings
