SELECT CASE grouping(country, city_id, brand)
           WHEN 0 THEN 'brand' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'total' END AS grain,
       week, country, city_id, brand, count(DISTINCT customer_id) AS customers, count(*) AS orders,
       sum(gmv) AS gmv_usd, sum(promo) AS promo_usd
FROM completed LEFT JOIN cities USING (city_id)
GROUP BY week, ROLLUP (country, city_id, brand)
