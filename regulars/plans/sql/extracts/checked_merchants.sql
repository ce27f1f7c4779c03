SELECT * FROM merchants
