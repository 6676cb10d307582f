WITH merged AS (FROM $merge_po_updates)
SELECT po_id, product_name, vendor_name, status, expected_delivery, days_late,
    try_cast(order_value AS DECIMAL(18, 2)) AS order_value
FROM (WITH purchase_orders AS (FROM merged) FROM $late_orders)
