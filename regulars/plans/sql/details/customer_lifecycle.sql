SELECT customer_id, segment AS brand, week, label, n AS orders, gmv AS gmv_usd, promo AS promo_usd,
       past_n AS past_orders, past_gmv AS past_gmv_usd, past_promo AS past_promo_usd
FROM buyers WHERE kind = 'brand' AND week = DATE '2024-03-04'
