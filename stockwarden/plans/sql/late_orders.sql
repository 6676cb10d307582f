SELECT
    po_id, product_name, vendor_name, order_date, expected_delivery, actual_delivery,
    days_late, quantity_ordered, status,
    round(quantity_ordered * unit_cost::DECIMAL(38, 4), 2)::DECIMAL(38, 2) AS order_value,
    row_number() OVER (ORDER BY days_late DESC NULLS LAST, po_id) AS row_no
FROM purchase_orders JOIN products USING (product_id) JOIN vendor_profiles USING (vendor_id)
WHERE status = 'In Transit' OR (status = 'Delivered' AND days_late > 3)
