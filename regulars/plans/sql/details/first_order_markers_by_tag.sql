SELECT DISTINCT customer_id, tag, week, 1 AS is_first
FROM listed JOIN pieces USING (merchant_id) WHERE week = DATE '2024-03-04'
