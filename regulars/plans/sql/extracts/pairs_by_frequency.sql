SELECT n AS orders, count(*) AS pairs, sum(gmv) AS gmv_usd
FROM past WHERE kind = 'brand' AND week = DATE '2024-03-04' GROUP BY n
