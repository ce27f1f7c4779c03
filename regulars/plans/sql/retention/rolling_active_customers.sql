WITH visits AS (
    SELECT DISTINCT city_id, customer_id, booked_on
    FROM completed WHERE city_id IS NOT NULL AND customer_id IS NOT NULL
),
calendar AS (
    SELECT city_id, DATE '2024-01-01' + unnest(range(182))::INTEGER AS report_day
    FROM (SELECT DISTINCT city_id FROM visits)
)
SELECT c.city_id, report_day,
       count(DISTINCT customer_id) FILTER (report_day - booked_on < 1) AS active_1d,
       count(DISTINCT customer_id) FILTER (report_day - booked_on < 7) AS active_7d,
       count(DISTINCT customer_id) FILTER (report_day - booked_on < 28) AS active_28d,
       count(DISTINCT customer_id) AS active_56d,
       active_7d / nullif(active_28d, 0) AS stickiness
FROM calendar c
LEFT JOIN visits v ON v.city_id = c.city_id AND booked_on BETWEEN report_day - 55 AND report_day
GROUP BY c.city_id, report_day
