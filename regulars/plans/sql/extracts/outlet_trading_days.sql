SELECT merchant_id, min(booked_on) AS first_seen, max(booked_on) AS last_seen
FROM home GROUP BY merchant_id
