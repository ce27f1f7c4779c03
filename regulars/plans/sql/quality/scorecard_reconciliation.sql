SELECT week, count(*) AS booking_rows,
       count(*) FILTER (city_id IS DISTINCT FROM 10) AS other_city_rows,
       count(*) FILTER (city_id = 10 AND state IS DISTINCT FROM 'COMPLETED') AS other_state_rows,
       count(*) FILTER (counted) AS brand_orders,
       count(*) FILTER (counted AND customer_id IS NULL) AS anonymous_orders,
       count(*) FILTER (counted AND brand IS NULL) AS unbranded_orders,
       count(*) FILTER (counted AND tags IS NULL) AS untagged_orders,
       coalesce(sum(len(string_split(tags, ','))) FILTER (counted), 0)::BIGINT AS tag_orders
FROM (SELECT *, city_id = 10 AND state = 'COMPLETED' AS counted FROM priced WHERE week IS NOT NULL)
GROUP BY week
