SELECT city_id, week, n AS booking_rows, missed_close,
       delays[(50 * n + 99) // 100] AS p50_days,
       delays[(95 * n + 99) // 100] AS p95_days,
       delays[(99 * n + 99) // 100] AS p99_days,
       delays[n] AS max_days
FROM (
    SELECT city_id, week, count(*) AS n, count(*) FILTER (loaded_at >= week + 7) AS missed_close,
           list_sort(list((loaded_at::DATE - booked_on)::INTEGER)) AS delays
    FROM priced WHERE week IS NOT NULL GROUP BY city_id, week
)
