SELECT booking_code, customer_id, city_name AS city, week, gmv - coalesce(promo, 0) AS net_usd
FROM home
