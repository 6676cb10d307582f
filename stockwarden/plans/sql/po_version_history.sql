WITH states AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY po_id ORDER BY changed_at NULLS FIRST, update_id) AS valid_to
    FROM (SELECT DISTINCT * FROM po_updates UNION ALL BY NAME SELECT *, false AS is_delete FROM purchase_orders)
)
SELECT
    po_id,
    (row_number() OVER (PARTITION BY po_id ORDER BY changed_at NULLS FIRST, update_id))::INTEGER AS version_no,
    update_id,
    changed_at AT TIME ZONE 'UTC' AS valid_from,
    states.valid_to AT TIME ZONE 'UTC' AS valid_to,
    states.valid_to IS NULL AS is_current,
    status, expected_delivery, actual_delivery, quantity_ordered, unit_cost
FROM states
WHERE NOT is_delete
