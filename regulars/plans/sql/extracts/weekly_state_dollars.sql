SELECT week, sum(if(state = 'COMPLETED', gmv, 0)) AS completed_usd,
       sum(if(state = 'CANCELLED', gmv, 0)) AS cancelled_usd,
       sum(if(state = 'UNALLOCATED', gmv, 0)) AS unallocated_usd,
       sum(if(state = 'FAILED', gmv, 0)) AS failed_usd,
       sum(if(state = 'REFUNDED', gmv, 0)) AS refunded_usd
FROM priced GROUP BY week
