SELECT segment AS tag, * EXCLUDE (kind, segment)
FROM lifecycle_cards WHERE kind = 'tag' AND week = DATE '2024-03-04'
