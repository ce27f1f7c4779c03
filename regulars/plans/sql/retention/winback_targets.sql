SELECT brand,
       (row_number() OVER (PARTITION BY brand ORDER BY past_cents DESC, customer_id))::INTEGER
           AS priority,
       customer_id, last_seen, past_orders, past_cents
FROM (
    SELECT brand, customer_id, max(booked_on) AS last_seen, count(*) AS past_orders,
           sum(if(abs(cents) <= 1e15, cents, 0)::BIGINT)::BIGINT AS past_cents
    FROM (SELECT *, floor(gmv * 100 + 0.5) AS cents FROM home_paired)
    WHERE booked_on BETWEEN DATE '2024-01-08' AND DATE '2024-03-10'
    GROUP BY brand, customer_id HAVING last_seen < DATE '2024-02-05'
)
QUALIFY priority <= 20
