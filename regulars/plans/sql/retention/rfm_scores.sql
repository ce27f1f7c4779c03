WITH recent AS (
    SELECT customer_id, (DATE '2024-07-01' - max(booked_on))::INTEGER AS recency_days,
           count(*) AS orders, sum(if(abs(cents) <= 1e15, cents, 0)::BIGINT)::BIGINT AS value_cents,
           count(*) OVER () AS n
    FROM (SELECT *, floor(gmv * 100 + 0.5) AS cents FROM completed)
    WHERE customer_id IS NOT NULL AND DATE '2024-07-01' - booked_on BETWEEN 1 AND 56
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY value_cents) - 1) // n)::INTEGER AS value_score
FROM recent
