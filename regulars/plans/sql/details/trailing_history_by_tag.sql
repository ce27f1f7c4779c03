SELECT customer_id, tag, min(booked_on) AS first_seen, max(booked_on) AS last_seen,
       count(*) AS orders, sum(gmv) AS gmv_usd, sum(promo) AS promo_usd
FROM home_lookback JOIN pieces USING (merchant_id) GROUP BY customer_id, tag
