SELECT
    row_no::INTEGER AS row_no, po_id, product_name, vendor_name, status, days_late,
    try_cast(order_value AS DECIMAL(18, 2)) AS order_value,
    coalesce(nullif(days_late, 0)::VARCHAR, 'In Transit') AS delay_label,
    coalesce('$$' || format('{:,.2f}', order_value), 'n/a') AS value_label
FROM $late_orders
WHERE row_no <= 8
