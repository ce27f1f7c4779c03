SELECT customer_id, brand, min(booked_on) AS first_seen, max(booked_on) AS last_seen,
       count(*) AS orders, sum(gmv) AS gmv_usd, sum(promo) AS promo_usd
FROM home_lookback ANTI JOIN (FROM home WHERE week = DATE '2024-03-04') USING (customer_id, brand)
GROUP BY customer_id, brand
