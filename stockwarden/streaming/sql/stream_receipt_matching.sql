WITH notices AS (
    FROM po_updates
    WHERE NOT is_delete AND status = 'Delivered' AND quantity_ordered > 0 AND actual_delivery > DATE '2026-04-16'
    QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY changed_at, update_id) = 1
)
SELECT
    notices.po_id, vendor_id, changed_at AT TIME ZONE 'UTC' AS noticed_at, quantity_ordered,
    count(quantity) AS receipt_count,
    coalesce(sum(quantity), 0)::BIGINT AS units_received,
    if(receipt_count = 0, 'missing', ['short', 'complete', 'excess'][2 + sign(units_received - quantity_ordered)])
        AS outcome
FROM notices
LEFT JOIN (SELECT DISTINCT * FROM stock_movements WHERE kind = 'receipt') AS receipt
    ON receipt.po_id = notices.po_id
        AND moved_at BETWEEN changed_at - INTERVAL 24 HOUR AND changed_at + INTERVAL 72 HOUR
GROUP BY notices.po_id, vendor_id, changed_at, quantity_ordered
