SELECT customer_id, segment AS brand, label,
       n AS past_orders, gmv AS past_gmv_usd, promo AS past_promo_usd
FROM lapsed WHERE kind = 'brand' AND week = DATE '2024-03-04'
