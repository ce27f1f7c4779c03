WITH pairs AS (
    SELECT brand, list_sort(list(DISTINCT booked_on)) AS dates
    FROM paired WHERE booked_on BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    GROUP BY customer_id, brand
),
durations AS (
    SELECT brand, (coalesce(dates[2], DATE '2024-06-30') - dates[1])::INTEGER AS duration_days,
           count(*) FILTER (len(dates) > 1) AS reordered,
           count(*) FILTER (len(dates) = 1) AS censored
    FROM pairs GROUP BY ALL
),
risks AS (
    SELECT *,
           sum(reordered + censored) OVER (PARTITION BY brand ORDER BY duration_days DESC) AS risk
    FROM durations
)
SELECT brand, duration_days, risk::BIGINT AS at_risk, reordered, censored,
       product(1 - reordered / risk) OVER (PARTITION BY brand ORDER BY duration_days) AS survival
FROM risks
