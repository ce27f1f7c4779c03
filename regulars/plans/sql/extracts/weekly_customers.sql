SELECT week, count(DISTINCT customer_id) AS customers FROM home GROUP BY week
