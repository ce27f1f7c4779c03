SELECT home_fact.*, tag_position, tag
FROM home_fact
JOIN (SELECT DISTINCT tags, tag_position, tag FROM merchants NATURAL JOIN pieces) USING (tags)
WHERE week = DATE '2024-03-04'
