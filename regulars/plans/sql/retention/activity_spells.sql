WITH starts AS (
    SELECT customer_id, brand, booked_on,
           row_number() OVER (PARTITION BY customer_id, brand ORDER BY booked_on) AS number
    FROM (SELECT DISTINCT customer_id, brand, booked_on FROM paired) d
    WHERE NOT EXISTS (FROM paired o WHERE o.customer_id = d.customer_id AND o.brand = d.brand
                        AND d.booked_on - o.booked_on BETWEEN 1 AND 28)
),
spells AS (
    SELECT customer_id, brand, number::INTEGER AS spell_number, min(booked_on) AS started_on,
           max(booked_on) AS ended_on, count(*) AS orders,
           sum(gmv) AS gmv_usd, sum(promo) AS promo_usd
    FROM paired ASOF JOIN starts USING (customer_id, brand, booked_on) GROUP BY ALL
)
SELECT *, (started_on - lag(ended_on) OVER timeline)::INTEGER AS days_away
FROM spells WINDOW timeline AS (PARTITION BY customer_id, brand ORDER BY spell_number)
