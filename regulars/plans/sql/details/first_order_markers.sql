SELECT DISTINCT customer_id, brand, week, 1 AS is_first FROM listed WHERE week = DATE '2024-03-04'
