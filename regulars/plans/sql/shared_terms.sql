-- The terms that the statements in this folder build on.
WITH priced AS (
    SELECT b.*, m.brand, m.tags, m.merchant_id IS NOT NULL AS known_outlet,
           date_trunc('week', booked_on)::DATE AS week,
           gross_value / nullif(fx_per_usd, 0) AS gmv,
           promo_value / nullif(fx_per_usd, 0) AS promo
    FROM bookings b LEFT JOIN merchants m ON b.merchant_id = m.merchant_id
),
completed AS (SELECT * FROM priced WHERE state = 'COMPLETED' AND booked_on IS NOT NULL),
home AS (SELECT * FROM completed WHERE city_id = 10),
paired AS (SELECT * FROM completed WHERE customer_id IS NOT NULL AND brand IS NOT NULL),
home_paired AS (SELECT * FROM paired WHERE city_id = 10),
home_lookback AS (SELECT * FROM home WHERE DATE '2024-03-04' - booked_on BETWEEN 1 AND 56),
listed AS (
    SELECT * FROM priced SEMI JOIN first_orders USING (customer_id, booking_code)
    WHERE booked_on IS NOT NULL
),
mondays AS (SELECT DATE '2024-01-01' + 7 * n::INTEGER AS monday FROM range(26) AS t(n)),
report_mondays AS (SELECT * FROM mondays WHERE monday >= DATE '2024-02-26'),

-- Every piece of each cuisine list, and the distinct non-empty ones.
pieces AS (
    SELECT *, trim(piece, ' ' || chr(9) || chr(10) || chr(13)) AS tag
    FROM (
        SELECT merchant_id, unnest(string_split(tags, ',')) AS piece,
               generate_subscripts(string_split(tags, ','), 1)::INTEGER AS tag_position
        FROM merchants
    )
),
cuisines AS (SELECT DISTINCT merchant_id, tag FROM pieces WHERE tag <> ''),

home_fact AS (
    SELECT customer_id, city_name, brand, tags, week, count(*) AS orders,
           sum(gmv) AS gmv_usd, sum(promo) AS promo_usd,
           min(booked_on) AS first_seen, max(booked_on) AS last_seen, week AS partition_date
    FROM home GROUP BY customer_id, city_name, brand, tags, week
),

corrected_bookings AS (
    SELECT *, false AS corrected FROM bookings ANTI JOIN booking_changes USING (booking_code)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, change_kind, changed_at), changed_at AS loaded_at,
           true AS corrected
    FROM booking_changes
    QUALIFY change_kind <> 'DELETE' AND 1 = row_number()
        OVER (PARTITION BY booking_code ORDER BY changed_at DESC, change_id DESC)
),

-- An outlet's segments of each kind. A booking at an unknown outlet has a null brand and list.
credited AS (
    SELECT 'brand' AS kind, brand AS segment, * FROM priced
    UNION ALL SELECT 'tags', tags, * FROM priced
    UNION ALL SELECT 'tag', tag, priced.* FROM priced JOIN pieces USING (merchant_id)
),
home_credited AS (SELECT * FROM credited WHERE city_id = 10 AND state = 'COMPLETED'),
present AS (
    SELECT kind, segment, customer_id, week, count(*) AS n, sum(gmv) AS gmv, sum(promo) AS promo
    FROM home_credited JOIN report_mondays ON week = monday GROUP BY ALL
),
past AS (
    SELECT kind, segment, customer_id, monday AS week, min(monday - booked_on) AS gap,
           count(*) AS n, sum(gmv) AS gmv, sum(promo) AS promo
    FROM home_credited JOIN report_mondays ON booked_on BETWEEN monday - 56 AND monday - 1
    GROUP BY kind, segment, customer_id, monday
),
won AS (
    SELECT DISTINCT kind, segment, customer_id, week, true AS is_won
    FROM credited SEMI JOIN first_orders USING (customer_id, booking_code)
),
buyers AS (
    SELECT present.*, past.n AS past_n, past.gmv AS past_gmv, past.promo AS past_promo,
           if(is_won, 'new', if(gap IS NULL, 'unseen', if(gap <= 28, 'active', 'resurrected')))
               AS label
    FROM present
    LEFT JOIN past USING (kind, segment, customer_id, week)
    LEFT JOIN won USING (kind, segment, customer_id, week)
),
lapsed AS (
    SELECT *, if(gap <= 28, 'pending', 'churned') AS label
    FROM past ANTI JOIN present USING (kind, segment, customer_id, week)
),
lifecycle_cards AS (
    SELECT kind, segment, week, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (label = 'new') AS new_customers,
           count(*) FILTER (label = 'active') AS active_customers,
           count(*) FILTER (label = 'resurrected') AS resurrected_customers,
           count(*) FILTER (label = 'unseen') AS unseen_customers,
           sum(if(label = 'new', n, 0))::BIGINT AS new_orders,
           sum(if(label = 'active', n, 0))::BIGINT AS active_orders,
           sum(if(label = 'resurrected', n, 0))::BIGINT AS resurrected_orders,
           sum(if(label = 'unseen', n, 0))::BIGINT AS unseen_orders,
           sum(if(label = 'new', gmv, 0)) AS new_gmv_usd,
           sum(if(label = 'active', gmv, 0)) AS active_gmv_usd,
           sum(if(label = 'resurrected', gmv, 0)) AS resurrected_gmv_usd,
           sum(if(label = 'unseen', gmv, 0)) AS unseen_gmv_usd,
           sum(if(label = 'new', promo, 0)) AS new_promo_usd,
           sum(if(label = 'active', promo, 0)) AS active_promo_usd,
           sum(if(label = 'resurrected', promo, 0)) AS resurrected_promo_usd,
           sum(if(label = 'unseen', promo, 0)) AS unseen_promo_usd
    FROM buyers GROUP BY kind, segment, week
),
lapse_cards AS (
    SELECT kind, segment, week, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (label = 'pending') AS pending_customers,
           count(*) FILTER (label = 'churned') AS churned_customers,
           sum(if(label = 'pending', n, 0))::BIGINT AS pending_orders,
           sum(if(label = 'churned', n, 0))::BIGINT AS churned_orders,
           sum(if(label = 'pending', gmv, 0)) AS pending_gmv_usd,
           sum(if(label = 'churned', gmv, 0)) AS churned_gmv_usd,
           sum(if(label = 'pending', promo, 0)) AS pending_promo_usd,
           sum(if(label = 'churned', promo, 0)) AS churned_promo_usd
    FROM lapsed GROUP BY kind, segment, week
)
