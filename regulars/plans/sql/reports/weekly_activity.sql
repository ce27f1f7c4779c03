SELECT customer_id, city_name, brand, tags, week, count(*) AS orders,
       sum(gmv) AS gmv_usd, sum(promo) AS promo_usd,
       min(booked_on) AS first_seen, max(booked_on) AS last_seen, week AS partition_date
FROM home
WHERE booked_on BETWEEN DATE '2024-01-01' AND DATE '2024-06-24'
GROUP BY customer_id, city_name, brand, tags, week
