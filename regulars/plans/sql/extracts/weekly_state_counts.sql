SELECT week, count(*) FILTER (state = 'COMPLETED') AS completed_rows,
       count(*) FILTER (state = 'CANCELLED') AS cancelled_rows,
       count(*) FILTER (state = 'UNALLOCATED') AS unallocated_rows,
       count(*) FILTER (state = 'FAILED') AS failed_rows,
       count(*) FILTER (state = 'REFUNDED') AS refunded_rows
FROM priced GROUP BY week
