SELECT customer_id, brand, max(booked_on) AS last_seen,
       (DATE '2024-03-04' - last_seen)::INTEGER AS gap_days,
       if(gap_days <= 28, 'pending', 'churned') AS label
FROM home_lookback GROUP BY customer_id, brand
