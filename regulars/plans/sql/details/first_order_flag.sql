SELECT home_fact.*, first_order_flag
FROM home_fact
LEFT JOIN (SELECT DISTINCT customer_id, brand, week, 'first order' AS first_order_flag FROM listed)
    USING (customer_id, brand, week)
WHERE week = DATE '2024-03-04'
