SELECT week, count(*) AS orders FROM home GROUP BY week
