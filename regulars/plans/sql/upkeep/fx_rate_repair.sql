SELECT booking_code, booked_on, c.currency, rate_date, r.fx_per_usd,
       gross_value / r.fx_per_usd AS gmv_usd, promo_value / r.fx_per_usd AS promo_usd
FROM (SELECT *, row_number() OVER () AS line FROM bookings WHERE coalesce(fx_per_usd, 0) = 0) b
LEFT JOIN cities c USING (city_id)
LEFT JOIN (FROM fx_rates WHERE isfinite(fx_per_usd) AND fx_per_usd > 0) r
    ON r.currency = c.currency AND rate_date BETWEEN booked_on - 7 AND booked_on
QUALIFY 1 = row_number()
    OVER (PARTITION BY line ORDER BY rate_date DESC, published_at DESC, r.fx_per_usd DESC)
