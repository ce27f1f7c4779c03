SELECT booking_code, merchant_id, brand, tags FROM priced
