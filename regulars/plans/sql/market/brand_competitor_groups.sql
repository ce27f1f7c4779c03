WITH RECURSIVE members AS (
    SELECT customer_id, brand, count(*) OVER (PARTITION BY brand) AS size
    FROM paired GROUP BY customer_id, brand
),
linked AS (
    SELECT a.brand, b.brand AS other
    FROM members a JOIN members b ON a.customer_id = b.customer_id AND a.brand <> b.brand
    GROUP BY a.brand, b.brand, a.size, b.size
    HAVING count(*) >= 5 AND 10 * count(*) >= a.size + b.size - count(*)
),
reached AS (
    SELECT brand, brand AS other FROM members
    UNION
    SELECT r.brand, l.other FROM reached r JOIN linked l ON r.other = l.brand
)
SELECT brand, (SELECT count(*) FROM linked l WHERE l.brand = r.brand) AS links,
       min(other) AS group_brand, count(*) AS group_size
FROM reached r GROUP BY brand
