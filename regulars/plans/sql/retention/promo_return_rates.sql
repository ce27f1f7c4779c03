WITH outcomes AS (
    SELECT brand,
           CASE WHEN gross_value IS NULL OR gross_value <= 0
                     OR NOT isfinite(gross_value) OR NOT isfinite(promo_value) THEN 'unknown'
                WHEN promo_value IS NULL OR promo_value <= 0 THEN 'none'
                WHEN promo_value < gross_value / 4 THEN 'light'
                WHEN promo_value < gross_value / 2 THEN 'medium'
                ELSE 'deep' END AS band,
           EXISTS (FROM paired n WHERE n.customer_id = o.customer_id AND n.brand = o.brand
                     AND n.booked_on - o.booked_on BETWEEN 1 AND 28) AS followed
    FROM paired o WHERE booked_on <= DATE '2024-06-02'
)
SELECT brand, band, count(*) AS orders, count(*) FILTER (followed) AS followed_orders,
       followed_orders / count(*) AS return_rate
FROM outcomes GROUP BY brand, band
