WITH recent AS (FROM completed WHERE booked_on BETWEEN DATE '2024-02-05' AND DATE '2024-03-10'),
kept_taste AS (
    SELECT DISTINCT customer_id, brand
    FROM (FROM home_paired JOIN cuisines USING (merchant_id))
    SEMI JOIN (FROM recent JOIN cuisines USING (merchant_id)) USING (customer_id, tag)
    WHERE DATE '2024-03-04' - booked_on BETWEEN 29 AND 56
),
destinations AS (
    SELECT segment, CASE
        WHEN EXISTS (FROM recent r WHERE r.customer_id = c.customer_id
                       AND r.brand = c.segment) THEN 'other_city'
        WHEN EXISTS (FROM kept_taste k WHERE k.customer_id = c.customer_id
                       AND k.brand = c.segment) THEN 'same_tag'
        WHEN EXISTS (FROM recent r WHERE r.customer_id = c.customer_id) THEN 'other_tag'
        ELSE 'stopped' END AS destination
    FROM lapsed c
    WHERE kind = 'brand' AND week = DATE '2024-03-04' AND label = 'churned'
      AND customer_id IS NOT NULL AND segment IS NOT NULL
)
SELECT segment AS brand, count(*) AS churned_customers,
       count(*) FILTER (destination = 'other_city') AS other_city,
       count(*) FILTER (destination = 'same_tag') AS same_tag,
       count(*) FILTER (destination = 'other_tag') AS other_tag,
       count(*) FILTER (destination = 'stopped') AS stopped
FROM destinations GROUP BY segment
