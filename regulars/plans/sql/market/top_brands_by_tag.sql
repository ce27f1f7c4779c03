WITH tagged AS (FROM paired JOIN cuisines USING (merchant_id)),
chart AS (
    SELECT tag, week, brand, count(DISTINCT customer_id) AS customers,
           row_number() OVER (PARTITION BY tag, week ORDER BY customers DESC, brand) AS place
    FROM tagged GROUP BY tag, week, brand
)
SELECT tag, week, place::INTEGER AS place, brand, customers, customers / audience AS reach,
       previous_place
FROM chart
JOIN (SELECT tag, week, count(DISTINCT customer_id) AS audience FROM tagged GROUP BY ALL)
    USING (tag, week)
LEFT JOIN (SELECT tag, week + 7 AS week, brand, place::INTEGER AS previous_place FROM chart)
    USING (tag, week, brand)
WHERE place <= 10
