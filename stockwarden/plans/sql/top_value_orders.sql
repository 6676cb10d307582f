SELECT
    (row_number() OVER (ORDER BY order_value DESC NULLS LAST, po_id))::INTEGER AS row_no,
    po_id, product_name, vendor_name, status, expected_delivery, days_late,
    try_cast(order_value AS DECIMAL(18, 2)) AS order_value
FROM $late_orders
ORDER BY 1
LIMIT 8
