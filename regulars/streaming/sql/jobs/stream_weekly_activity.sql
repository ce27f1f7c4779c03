SELECT * FROM home_fact
