SELECT segment AS brand, * EXCLUDE (kind, segment), week AS partition_date
FROM lapse_cards WHERE kind = 'brand' AND week = DATE '2024-03-04'
