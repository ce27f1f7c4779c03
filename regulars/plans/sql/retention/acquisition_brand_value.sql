WITH entries AS (
    FROM listed
    QUALIFY 1 = row_number()
        OVER (PARTITION BY customer_id ORDER BY booked_on, booking_code, merchant_id NULLS LAST)
)
SELECT e.brand, count(DISTINCT e.customer_id) AS acquired_customers,
       count(DISTINCT o.customer_id) AS returned_customers,
       count(DISTINCT o.customer_id) FILTER (o.brand = e.brand) AS loyal_customers,
       count(o.customer_id) AS later_orders, coalesce(sum(o.gmv), 0) AS later_gmv_usd
FROM entries e
LEFT JOIN completed o
    ON o.customer_id = e.customer_id AND o.booked_on BETWEEN e.booked_on + 1 AND e.booked_on + 56
WHERE e.brand IS NOT NULL AND e.booked_on BETWEEN DATE '2024-01-01' AND DATE '2024-05-05'
GROUP BY e.brand
