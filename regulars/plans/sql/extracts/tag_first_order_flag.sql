SELECT home_fact.*, tag_position, tag, if(is_won, 'first order', NULL) AS first_order_flag
FROM home_fact
JOIN (SELECT DISTINCT tags, tag_position, tag FROM merchants NATURAL JOIN pieces) USING (tags)
LEFT JOIN (SELECT *, segment AS tag FROM won WHERE kind = 'tag') USING (customer_id, tag, week)
WHERE week = DATE '2024-03-04'
