SELECT segment AS tag, * EXCLUDE (kind, segment), week AS partition_date
FROM lapse_cards WHERE kind = 'tag' AND week = DATE '2024-03-04'
