SELECT merchant_id, city_name, week, count(*) AS orders,
       sum(gmv) AS gmv_usd, sum(promo) AS promo_usd,
       min(booked_on) AS first_seen, max(booked_on) AS last_seen, week AS partition_date
FROM home GROUP BY merchant_id, city_name, week
