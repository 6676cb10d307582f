WITH waiting AS (SELECT product_id, sum(shortfall) AS units FROM $backorder_allocation GROUP BY product_id),
queued AS (
    SELECT
        *,
        sum(quantity_ordered) OVER (PARTITION BY product_id ORDER BY expected_delivery, po_id) - quantity_ordered
            AS ahead
    FROM purchase_orders
    WHERE status = 'In Transit' AND quantity_ordered > 0 AND expected_delivery IS NOT NULL
)
SELECT
    po_id, product_id, vendor_id, expected_delivery, quantity_ordered,
    greatest(DATE '2026-04-16' - expected_delivery, 0)::INTEGER AS days_overdue,
    risk_level,
    coalesce(ahead = 0 AND risk_level IN ('CRITICAL', 'STOCKOUT RISK'), false) AS relieves_stock,
    if(units > ahead, least(units - ahead, quantity_ordered), 0)::BIGINT AS awaited_units,
    row_number() OVER (ORDER BY relieves_stock DESC, awaited_units DESC, po_id) AS priority_no
FROM queued LEFT JOIN waiting USING (product_id) LEFT JOIN $inventory_risk USING (product_id)
WHERE relieves_stock OR awaited_units > 0
