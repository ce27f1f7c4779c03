SELECT tag, week, count(*) AS orders, sum(1 / coalesce(k, 1)) AS allocated_orders,
       coalesce(sum(gmv / coalesce(k, 1)), 0) AS allocated_gmv_usd,
       coalesce(sum(promo / coalesce(k, 1)), 0) AS allocated_promo_usd
FROM completed
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY merchant_id) AS k FROM cuisines)
    USING (merchant_id)
GROUP BY tag, week
