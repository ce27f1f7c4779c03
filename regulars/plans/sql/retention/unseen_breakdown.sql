WITH reasons AS (
    SELECT segment, week, CASE
        WHEN EXISTS (FROM home_paired o WHERE o.customer_id = u.customer_id
                       AND o.brand = u.segment AND o.booked_on < u.week) THEN 'long_lapsed'
        WHEN EXISTS (FROM listed l WHERE l.customer_id = u.customer_id
                       AND l.week = u.week) THEN 'first_week'
        WHEN EXISTS (FROM home_paired o WHERE o.customer_id = u.customer_id
                       AND o.booked_on < u.week) THEN 'cross_brand'
        ELSE 'no_record' END AS reason
    FROM buyers u
    WHERE kind = 'brand' AND label = 'unseen' AND customer_id IS NOT NULL AND segment IS NOT NULL
)
SELECT segment AS brand, week, count(*) AS unseen_customers,
       count(*) FILTER (reason = 'long_lapsed') AS long_lapsed,
       count(*) FILTER (reason = 'first_week') AS first_week,
       count(*) FILTER (reason = 'cross_brand') AS cross_brand,
       count(*) FILTER (reason = 'no_record') AS no_record
FROM reasons GROUP BY segment, week
