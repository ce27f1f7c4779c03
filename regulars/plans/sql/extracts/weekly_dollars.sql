SELECT week, sum(gmv) AS gmv_usd, sum(promo) AS promo_usd FROM home GROUP BY week
