SELECT customer_id, city_name, brand, tags, week, count(*) AS orders,
       sum(gmv) AS gmv_usd, sum(promo) AS promo_usd,
       min(booked_on) AS first_seen, max(booked_on) AS last_seen, week AS partition_date,
       count(DISTINCT date_trunc('month', loaded_at)) AS loads
FROM completed GROUP BY customer_id, city_name, brand, tags, week
