-- The sound extract lines that no later line with the same key supersedes.
SELECT line_id, target, fields
FROM $parsed_extract_lines
WHERE verdict = 'sound'
QUALIFY target = 'customer_orders' OR line_id = max(line_id) OVER (
    PARTITION BY target, if(target = 'purchase_orders', fields[1], try_cast(fields[1] AS BIGINT)::VARCHAR)
)
