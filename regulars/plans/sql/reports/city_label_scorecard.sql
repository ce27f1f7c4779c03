WITH pairs AS (
    SELECT city_id, customer_id, monday,
           count(*) FILTER (booked_on >= monday) AS now,
           count(*) FILTER (booked_on < monday) AS earlier,
           min(monday - booked_on) FILTER (booked_on < monday) AS gap
    FROM completed JOIN report_mondays ON booked_on BETWEEN monday - 56 AND monday + 6
    WHERE city_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY city_id, customer_id, monday
),
labelled AS (
    SELECT *, CASE
        WHEN now = 0 THEN if(gap <= 28, 'pending', 'churned')
        WHEN EXISTS (FROM listed l WHERE l.customer_id = p.customer_id AND l.city_id = p.city_id
                       AND l.week = p.monday) THEN 'new'
        WHEN earlier = 0 THEN 'unseen'
        ELSE if(gap <= 28, 'active', 'resurrected') END AS label
    FROM pairs p
)
SELECT city_id, monday AS week,
       count(*) FILTER (label = 'new') AS new_customers,
       count(*) FILTER (label = 'active') AS active_customers,
       count(*) FILTER (label = 'resurrected') AS resurrected_customers,
       count(*) FILTER (label = 'unseen') AS unseen_customers,
       count(*) FILTER (label = 'pending') AS pending_customers,
       count(*) FILTER (label = 'churned') AS churned_customers,
       sum(if(label = 'new', now, 0))::BIGINT AS new_orders,
       sum(if(label = 'active', now, 0))::BIGINT AS active_orders,
       sum(if(label = 'resurrected', now, 0))::BIGINT AS resurrected_orders,
       sum(if(label = 'unseen', now, 0))::BIGINT AS unseen_orders,
       sum(if(label = 'pending', earlier, 0))::BIGINT AS pending_orders,
       sum(if(label = 'churned', earlier, 0))::BIGINT AS churned_orders
FROM labelled GROUP BY city_id, monday
