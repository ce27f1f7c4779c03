SELECT tag, report_week, count(*) AS orders, sum(gmv) AS gmv_usd, sum(promo) AS promo_usd
FROM (
    SELECT tag, gmv, promo, week + 7 * unnest(range(1, 9))::INTEGER AS report_week
    FROM completed JOIN pieces USING (merchant_id)
)
GROUP BY tag, report_week
