WITH pairs AS (
    SELECT brand, customer_id, monday,
           bool_or(monday - booked_on BETWEEN 1 AND 28) AS opens,
           bool_or(monday + 7 - booked_on BETWEEN 1 AND 28) AS closes,
           bool_or(booked_on < monday) AS is_known
    FROM paired JOIN mondays ON booked_on < monday + 7
    WHERE monday >= DATE '2024-01-29' GROUP BY brand, customer_id, monday
)
SELECT brand, monday AS week, count(*) FILTER (opens) AS opening_customers,
       count(*) FILTER (NOT is_known) AS first_time_customers,
       count(*) FILTER (is_known AND NOT opens) AS returned_customers,
       count(*) FILTER (NOT closes) AS lost_customers,
       count(*) FILTER (closes) AS closing_customers,
       lost_customers / nullif(opening_customers, 0) AS churn_rate
FROM pairs WHERE opens OR closes GROUP BY brand, monday
