WITH steps AS (
    SELECT customer_id, brand AS from_brand, lead(brand) OVER timeline AS to_brand,
           lead(booked_on) OVER timeline - booked_on AS gap
    FROM (SELECT DISTINCT customer_id, booked_on, booking_code, brand FROM paired)
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY booked_on, booking_code, brand)
)
SELECT from_brand, to_brand, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       avg(gap) AS mean_gap_days, count(*) / sum(count(*)) OVER (PARTITION BY from_brand) AS share
FROM steps WHERE to_brand IS NOT NULL GROUP BY from_brand, to_brand
