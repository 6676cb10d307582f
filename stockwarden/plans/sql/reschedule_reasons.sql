WITH moves AS (
    SELECT
        *,
        expected_delivery
            - lag(expected_delivery) OVER (PARTITION BY po_id ORDER BY changed_at NULLS FIRST, update_id) AS moved
    FROM (SELECT DISTINCT * FROM po_updates WHERE NOT is_delete UNION ALL BY NAME FROM purchase_orders)
)
SELECT
    vendor_id,
    coalesce(
        nullif(translate(trim(note, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown'
    ) AS reason,
    count(*) AS push_count,
    count(DISTINCT po_id) AS order_count,
    sum(moved)::BIGINT AS days_added,
    max(moved)::INTEGER AS longest_push
FROM moves
WHERE moved > 0 AND vendor_id IS NOT NULL
GROUP BY 1, 2
