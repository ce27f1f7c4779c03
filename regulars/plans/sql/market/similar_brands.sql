WITH members AS (
    SELECT customer_id, brand, count(*) OVER (PARTITION BY brand) AS size
    FROM paired GROUP BY customer_id, brand QUALIFY size >= 20
)
SELECT a.brand, b.brand AS other_brand, a.size AS customers, b.size AS other_customers,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.customer_id = b.customer_id AND a.brand < b.brand
GROUP BY a.brand, b.brand, a.size, b.size
HAVING 100 * count(*) >= 15 * (a.size + b.size - count(*))
