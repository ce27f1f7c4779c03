SELECT merchant_id, tag_position, tag FROM pieces
