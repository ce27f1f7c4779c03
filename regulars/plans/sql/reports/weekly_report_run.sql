WITH stored_rows AS (
    SELECT 'weekly_activity' AS table_name, week, orders AS n, gmv_usd AS gmv, promo_usd AS promo
    FROM home_fact WHERE week BETWEEN DATE '2024-01-08' AND DATE '2024-03-04'
    UNION ALL
    SELECT kind || '_lifecycle', week, sum(n), sum(gmv), sum(promo)
    FROM buyers WHERE kind IN ('brand', 'tag') AND week = DATE '2024-03-04'
    GROUP BY kind, segment, week
    UNION ALL
    SELECT 'brand_lapse', week, sum(n), sum(gmv), sum(promo)
    FROM lapsed WHERE kind = 'brand' AND week = DATE '2024-03-04' GROUP BY segment, week
)
SELECT table_name, week, count(*) AS row_count, sum(n)::BIGINT AS orders,
       coalesce(sum(gmv), 0) AS gmv_usd, coalesce(sum(promo), 0) AS promo_usd
FROM stored_rows GROUP BY table_name, week
