SELECT * FROM first_orders
