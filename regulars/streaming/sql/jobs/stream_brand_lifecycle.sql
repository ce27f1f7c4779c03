WITH evidence AS (
    SELECT *,
           EXISTS (FROM listed l WHERE l.customer_id = p.customer_id AND l.brand = p.brand
                     AND l.week = p.week) AS is_new,
           (SELECT min(p.week - o.booked_on) FROM home_paired o
            WHERE o.customer_id = p.customer_id AND o.brand = p.brand
              AND p.week - o.booked_on BETWEEN 1 AND 56) AS gap
    FROM (SELECT DISTINCT customer_id, brand, week FROM home_paired) p
)
SELECT brand, week, count(*) AS customers, count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (NOT is_new AND gap <= 28) AS active_customers,
       count(*) FILTER (NOT is_new AND gap > 28) AS resurrected_customers,
       count(*) FILTER (NOT is_new AND gap IS NULL) AS unseen_customers
FROM evidence GROUP BY brand, week
