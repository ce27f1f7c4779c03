SELECT brand, date_trunc('week', booked_on)::DATE AS week, count(*) AS orders,
       sum(gross_value / nullif(fx_per_usd, 0)) AS gmv_usd,
       sum(promo_value / nullif(fx_per_usd, 0)) AS promo_usd
FROM corrected_bookings LEFT JOIN merchants USING (merchant_id)
WHERE state = 'COMPLETED' AND booked_on IS NOT NULL GROUP BY ALL
