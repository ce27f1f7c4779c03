SELECT segment AS brand, * EXCLUDE (kind, segment), week AS partition_date
FROM lifecycle_cards WHERE kind = 'brand'
