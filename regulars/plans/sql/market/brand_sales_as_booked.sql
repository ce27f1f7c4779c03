WITH daily AS (
    FROM merchant_edits QUALIFY edit_id = max(edit_id) OVER (PARTITION BY merchant_id, effective_on)
),
newest AS (FROM daily QUALIFY effective_on = max(effective_on) OVER (PARTITION BY merchant_id))
SELECT week, if(d.edit_id IS NULL, o.brand, d.brand) AS brand_then,
       if(n.edit_id IS NULL, o.brand, n.brand) AS brand_now,
       count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(gmv) AS gmv_usd, sum(promo) AS promo_usd
FROM completed o
ASOF LEFT JOIN daily d ON o.merchant_id = d.merchant_id AND o.booked_on >= d.effective_on
LEFT JOIN newest n ON o.merchant_id = n.merchant_id
GROUP BY ALL
