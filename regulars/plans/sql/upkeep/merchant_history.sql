WITH candidates AS (
    SELECT merchant_id, brand, tags, NULL::DATE AS valid_from FROM merchants
    UNION ALL
    SELECT merchant_id, brand, tags, effective_on FROM merchant_edits
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY merchant_id, effective_on)
),
kept AS (
    FROM candidates
    WINDOW before AS (PARTITION BY merchant_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER before = 1
         OR brand IS DISTINCT FROM lag(brand) OVER before
         OR tags IS DISTINCT FROM lag(tags) OVER before
)
SELECT merchant_id, (row_number() OVER timeline)::INTEGER AS version_number, brand, tags,
       valid_from, lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM kept WINDOW timeline AS (PARTITION BY merchant_id ORDER BY valid_from NULLS FIRST)
