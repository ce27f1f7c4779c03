SELECT booking_code, fx_per_usd, gmv AS gmv_usd, promo AS promo_usd FROM priced
