SELECT segment AS tags, * EXCLUDE (kind, segment)
FROM lifecycle_cards WHERE kind = 'tags' AND week = DATE '2024-03-04'
