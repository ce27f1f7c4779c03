WITH silent AS (
    SELECT monday, min(monday - booked_on) FILTER (booked_on < monday) AS gap,
           bool_or(booked_on >= monday + 7) AS back
    FROM home_paired JOIN report_mondays ON booked_on BETWEEN monday - 56 AND monday + 62
    WHERE monday <= DATE '2024-04-29'
    GROUP BY monday, customer_id, brand HAVING gap IS NOT NULL AND NOT bool_or(week = monday)
)
SELECT monday AS week, active_days,
       count(*) FILTER (gap <= active_days) AS pending_pairs,
       count(*) FILTER (gap > active_days) AS churned_pairs,
       count(*) FILTER (gap <= active_days AND back) AS pending_back,
       count(*) FILTER (gap > active_days AND back) AS churned_back,
       churned_back / nullif(churned_pairs, 0) AS false_churn_rate
FROM (SELECT *, unnest([7, 14, 21, 28, 35, 42, 49]) AS active_days FROM silent)
GROUP BY monday, active_days
