SELECT customer_id, brand, booked_on AS last_seen, booked_on + 29 AS churned_on,
       lead(booked_on) OVER (PARTITION BY customer_id, brand ORDER BY booked_on) AS returned_on
FROM (SELECT DISTINCT customer_id, brand, booked_on FROM home_paired)
QUALIFY coalesce(returned_on >= churned_on, true)
    AND churned_on <= least(max(booked_on) OVER (), DATE '2024-06-30')
