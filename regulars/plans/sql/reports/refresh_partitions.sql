SELECT * FROM home_fact WHERE week NOT BETWEEN DATE '2023-12-25' AND DATE '2024-03-04'
UNION ALL
SELECT customer_id, city_name, brand, tags, date_trunc('week', booked_on)::DATE, count(*),
       sum(gross_value / nullif(fx_per_usd, 0)), sum(promo_value / nullif(fx_per_usd, 0)),
       min(booked_on), max(booked_on), date_trunc('week', booked_on)::DATE
FROM corrected_bookings LEFT JOIN merchants USING (merchant_id)
WHERE city_id = 10 AND state = 'COMPLETED'
  AND booked_on BETWEEN DATE '2023-12-25' AND DATE '2024-03-10'
GROUP BY ALL
