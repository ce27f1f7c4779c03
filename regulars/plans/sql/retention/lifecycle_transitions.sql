WITH labels AS (
    SELECT customer_id, segment AS brand, week, label
    FROM (FROM buyers UNION ALL BY NAME FROM lapsed)
    WHERE kind = 'brand' AND customer_id IS NOT NULL AND segment IS NOT NULL
),
moves AS (
    SELECT brand, week, coalesce(a.label, 'absent') AS from_label,
           coalesce(b.label, 'absent') AS to_label, count(*) AS customers
    FROM (SELECT * REPLACE (week + 7 AS week) FROM labels) a
    FULL JOIN labels b USING (customer_id, brand, week)
    WHERE week BETWEEN DATE '2024-03-04' AND DATE '2024-06-24' GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY brand, week, from_label) AS share FROM moves
