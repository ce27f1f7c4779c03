SELECT customer_id, coalesce(supplied, derived) AS booking_code,
       CASE WHEN supplied IS NOT NULL THEN 'kept'
            WHEN listings IS NULL THEN 'inserted'
            WHEN derived IS NOT NULL THEN 'filled'
            ELSE 'empty' END AS outcome
FROM (
    SELECT customer_id, min(booking_code) AS supplied, count(*) AS listings
    FROM first_orders GROUP BY customer_id
)
FULL JOIN (
    SELECT customer_id, first(booking_code ORDER BY booked_on, booking_code) AS derived
    FROM completed WHERE customer_id IS NOT NULL GROUP BY customer_id
) USING (customer_id)
