SELECT * FROM home_fact WHERE week BETWEEN DATE '2024-01-08' AND DATE '2024-03-04'
