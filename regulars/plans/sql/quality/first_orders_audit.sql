WITH entries AS (
    SELECT c.customer_id AS id, count(f.customer_id) AS listed_rows,
           count(DISTINCT booking_code) AS listed_codes, min(booking_code) AS code
    FROM (SELECT customer_id FROM bookings UNION SELECT customer_id FROM first_orders) c
    LEFT JOIN first_orders f ON c.customer_id = f.customer_id
    WHERE c.customer_id IS NOT NULL GROUP BY c.customer_id
),
evidence AS (
    SELECT *,
           EXISTS (FROM bookings WHERE booking_code = code) AS is_found,
           EXISTS (FROM bookings WHERE booking_code = code AND customer_id = id) AS is_own,
           (SELECT min(booked_on) FROM bookings WHERE booking_code = code AND customer_id = id)
               AS listed_on,
           (SELECT min(booked_on) FROM bookings WHERE customer_id = id) AS earliest
    FROM entries
)
SELECT id AS customer_id, listed_rows, listed_codes,
       CASE WHEN listed_rows = 0 THEN 'not_listed'
            WHEN listed_codes = 0 THEN 'no_code'
            WHEN listed_codes > 1 THEN 'conflicting'
            WHEN NOT is_found THEN 'code_not_found'
            WHEN NOT is_own THEN 'other_customer'
            WHEN listed_on IS NULL THEN 'undated'
            WHEN earliest < listed_on THEN 'not_earliest'
            ELSE 'ok' END AS finding
FROM evidence
