SELECT segment AS brand, (gap - 1) // 7 AS silent_weeks, count(*) AS pairs
FROM past WHERE kind = 'brand' AND week = DATE '2024-03-04' GROUP BY ALL
