SELECT customer_id, segment AS brand, label = 'new' AS is_new
FROM buyers WHERE kind = 'brand' AND week = DATE '2024-03-04'
