SELECT *
FROM (
    SELECT *, count(*) OVER (PARTITION BY booking_code) AS copies
    FROM bookings
    QUALIFY copies = row_number() OVER (
        PARTITION BY booking_code
        ORDER BY loaded_at, customer_id NULLS FIRST, merchant_id NULLS FIRST, booked_on NULLS FIRST,
                 city_id NULLS FIRST, city_name NULLS FIRST, state NULLS FIRST,
                 gross_value NULLS FIRST, promo_value NULLS FIRST, fx_per_usd NULLS FIRST)
)
JOIN (
    SELECT booking_code, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM bookings) GROUP BY booking_code
) USING (booking_code)
