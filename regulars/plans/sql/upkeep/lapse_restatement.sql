WITH views AS (
    SELECT true AS is_published, * FROM bookings WHERE loaded_at < TIMESTAMP '2024-03-11'
    UNION ALL BY NAME
    SELECT false AS is_published, * FROM corrected_bookings
),
labels AS (
    SELECT is_published, customer_id, brand,
           CASE WHEN max(booked_on) >= DATE '2024-03-04' THEN 'ordering'
                WHEN max(booked_on) >= DATE '2024-02-05' THEN 'pending'
                ELSE 'churned' END AS label
    FROM views JOIN merchants USING (merchant_id)
    WHERE city_id = 10 AND state = 'COMPLETED' AND customer_id IS NOT NULL AND brand IS NOT NULL
      AND booked_on BETWEEN DATE '2024-01-08' AND DATE '2024-03-10'
    GROUP BY is_published, customer_id, brand
)
SELECT customer_id, brand,
       coalesce(max(label) FILTER (is_published), 'absent') AS published_label,
       coalesce(max(label) FILTER (NOT is_published), 'absent') AS final_label
FROM labels GROUP BY customer_id, brand HAVING published_label <> final_label
