SELECT booking_code, week - 56 AS lookback_from, week + 7 AS closes_on FROM priced
