SELECT customer_id, brand, count(*) AS orders, sum(gmv) AS gmv_usd, sum(promo) AS promo_usd, week
FROM home WHERE week = DATE '2024-03-04' GROUP BY customer_id, brand, week
