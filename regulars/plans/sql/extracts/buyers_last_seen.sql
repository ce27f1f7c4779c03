SELECT customer_id, segment AS brand, p.n AS orders, p.gmv AS gmv_usd, p.promo AS promo_usd, week,
       week - gap::INTEGER AS last_seen, gap::INTEGER AS gap_days
FROM present p LEFT JOIN past USING (kind, segment, customer_id, week)
WHERE kind = 'brand' AND week = DATE '2024-03-04'
