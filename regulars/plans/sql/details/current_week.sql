SELECT * FROM home_fact WHERE week = DATE '2024-03-04'
