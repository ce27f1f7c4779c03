SELECT merchant_id,
       if(edit_id IS NULL, m.brand, e.brand) AS brand,
       if(edit_id IS NULL, m.tags, e.tags) AS tags,
       effective_on,
       CASE WHEN m.merchant_id IS NULL THEN 'inserted'
            WHEN edit_id IS NULL THEN 'unchanged'
            WHEN m.brand IS DISTINCT FROM e.brand OR m.tags IS DISTINCT FROM e.tags THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merchants m
FULL JOIN (
    FROM merchant_edits
    QUALIFY 1 = row_number()
        OVER (PARTITION BY merchant_id ORDER BY effective_on DESC, edit_id DESC)
) e USING (merchant_id)
