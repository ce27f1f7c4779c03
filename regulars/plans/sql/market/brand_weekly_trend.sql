WITH counts AS (SELECT brand, week, count(*) AS n FROM completed GROUP BY brand, week),
reported AS (
    SELECT DISTINCT brand, monday
    FROM counts JOIN report_mondays ON week BETWEEN monday - 56 AND monday WHERE brand IS NOT NULL
),
filled AS (
    SELECT brand, monday, monday - week AS age, coalesce(n, 0) AS n
    FROM (SELECT *, monday - 7 * unnest(range(9))::INTEGER AS week FROM reported)
    LEFT JOIN counts USING (brand, week)
)
SELECT brand, monday AS week, max(n) FILTER (age = 0) AS orders,
       max(n) FILTER (age = 7) AS previous_orders,
       (orders - previous_orders) / nullif(previous_orders, 0) AS growth,
       avg(n) FILTER (age > 0) AS baseline_mean, stddev_samp(n) FILTER (age > 0) AS baseline_stddev,
       if(count(DISTINCT n) FILTER (age > 0) > 1, (orders - baseline_mean) / baseline_stddev, NULL)
           AS z_score
FROM filled GROUP BY brand, monday
