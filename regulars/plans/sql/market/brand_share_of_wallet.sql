WITH pairs AS (
    SELECT brand, count(*) AS n, sum(gmv) AS spent, count(*) OVER wallet AS brands,
           max(count(*)) OVER wallet AS most, sum(count(*)) OVER wallet AS all_n,
           sum(sum(gmv)) OVER wallet AS all_spent
    FROM paired GROUP BY customer_id, brand WINDOW wallet AS (PARTITION BY customer_id)
)
SELECT brand, count(*) AS customers, count(*) FILTER (brands = 1) AS sole_customers,
       count(*) FILTER (n = most) AS favourite_customers, sum(n) / sum(all_n) AS order_share,
       coalesce(sum(spent), 0) AS gmv_usd, coalesce(sum(all_spent), 0) AS wallet_usd
FROM pairs GROUP BY brand
