WITH outcomes AS (
    SELECT city_id, state,
           (SELECT min(n.booked_on - b.booked_on) FROM completed n
            WHERE n.customer_id = b.customer_id
              AND n.booked_on - b.booked_on BETWEEN 1 AND 28) AS wait
    FROM bookings b WHERE customer_id IS NOT NULL AND booked_on <= DATE '2024-06-02'
)
SELECT city_id, state, count(*) AS attempts, count(wait) AS followed_attempts,
       count(wait) / count(*) AS return_rate, avg(wait) AS mean_days_to_return
FROM outcomes GROUP BY city_id, state
