SELECT * EXCLUDE (loaded_at, brand, tags, known_outlet, gmv, promo),
       gmv AS gmv_usd, promo AS promo_usd
FROM home
