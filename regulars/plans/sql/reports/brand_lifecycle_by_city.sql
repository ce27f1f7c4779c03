WITH pairs AS (
    SELECT city_id, customer_id, brand, week, count(*) AS n, sum(gmv) AS gmv, sum(promo) AS promo
    FROM completed WHERE city_id IS NOT NULL AND week = DATE '2024-03-04' GROUP BY ALL
),
labelled AS (
    SELECT *,
           (SELECT min(p.week - o.booked_on) FROM completed o
            WHERE o.city_id = p.city_id AND o.customer_id = p.customer_id AND o.brand = p.brand
              AND o.booked_on < p.week) AS gap,
           CASE WHEN EXISTS (FROM listed l WHERE l.customer_id = p.customer_id
                               AND l.brand = p.brand AND l.week = p.week) THEN 'new' END AS won
    FROM pairs p
)
SELECT city_id, brand, week, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (label = 'new') AS new_customers,
       count(*) FILTER (label = 'active') AS active_customers,
       count(*) FILTER (label = 'resurrected') AS resurrected_customers,
       count(*) FILTER (label = 'unseen') AS unseen_customers,
       sum(if(label = 'new', n, 0))::BIGINT AS new_orders,
       sum(if(label = 'active', n, 0))::BIGINT AS active_orders,
       sum(if(label = 'resurrected', n, 0))::BIGINT AS resurrected_orders,
       sum(if(label = 'unseen', n, 0))::BIGINT AS unseen_orders,
       sum(if(label = 'new', gmv, 0)) AS new_gmv_usd,
       sum(if(label = 'active', gmv, 0)) AS active_gmv_usd,
       sum(if(label = 'resurrected', gmv, 0)) AS resurrected_gmv_usd,
       sum(if(label = 'unseen', gmv, 0)) AS unseen_gmv_usd,
       sum(if(label = 'new', promo, 0)) AS new_promo_usd,
       sum(if(label = 'active', promo, 0)) AS active_promo_usd,
       sum(if(label = 'resurrected', promo, 0)) AS resurrected_promo_usd,
       sum(if(label = 'unseen', promo, 0)) AS unseen_promo_usd,
       week AS partition_date
FROM (
    SELECT *,
           coalesce(won, if(gap <= 28, 'active', if(gap <= 56, 'resurrected', 'unseen'))) AS label
    FROM labelled
)
GROUP BY city_id, brand, week
