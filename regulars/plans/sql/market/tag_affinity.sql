WITH tastes AS (
    SELECT customer_id, tag, count(*) OVER (PARTITION BY tag) AS buying
    FROM completed JOIN cuisines USING (merchant_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id, tag
)
SELECT a.tag, b.tag AS other_tag, count(*) AS shared_customers, count(*) / a.buying AS confidence,
       confidence * (SELECT count(DISTINCT customer_id) FROM tastes) / b.buying AS lift
FROM tastes a JOIN tastes b ON a.customer_id = b.customer_id AND a.tag <> b.tag
GROUP BY a.tag, b.tag, a.buying, b.buying
