SELECT merchant_id, len(string_split(tags, ','))::INTEGER AS pieces,
       string_split(tags, ',')[1] AS first_piece
FROM merchants
