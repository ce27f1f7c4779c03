WITH members AS (SELECT customer_id, min(week) AS cohort_week FROM listed GROUP BY customer_id)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS age_weeks,
       count(DISTINCT m.customer_id) AS cohort_customers,
       count(DISTINCT m.customer_id) FILTER (week = monday) AS active_customers,
       active_customers / cohort_customers AS retention,
       coalesce(sum(gmv), 0) AS gmv_usd_to_date, coalesce(sum(promo), 0) AS promo_usd_to_date
FROM members m
JOIN mondays ON monday >= cohort_week
LEFT JOIN completed o ON o.customer_id = m.customer_id AND week BETWEEN cohort_week AND monday
WHERE cohort_week >= DATE '2024-01-01'
GROUP BY cohort_week, monday
