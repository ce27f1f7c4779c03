SELECT week, count(*) AS booking_rows, count(*) - count(DISTINCT booking_code) AS repeated_codes,
       count(*) FILTER (customer_id IS NULL) AS no_customer,
       count(*) FILTER (NOT known_outlet) AS unknown_merchant,
       count(*) FILTER (known_outlet AND coalesce(brand, '') = '') AS no_brand,
       count(*) FILTER (known_outlet AND coalesce(tags, '') = '') AS no_tags,
       count(*) FILTER (coalesce(state, '')
           NOT IN ('COMPLETED', 'CANCELLED', 'UNALLOCATED', 'FAILED', 'REFUNDED')) AS odd_state,
       count(*) - count(*) FILTER (isfinite(fx_per_usd) AND fx_per_usd > 0) AS bad_rate,
       count(*) - count(*) FILTER (isfinite(gross_value) AND gross_value >= 0) AS bad_amount
FROM priced GROUP BY week
