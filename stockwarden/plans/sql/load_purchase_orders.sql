SELECT
    fields[1] AS po_id,
    fields[2]::BIGINT AS product_id,
    fields[3]::BIGINT AS vendor_id,
    fields[4]::DATE AS order_date,
    fields[5]::DATE AS expected_delivery,
    fields[6]::DATE AS actual_delivery,
    if(actual_delivery < expected_delivery, 0, actual_delivery - expected_delivery)::INTEGER AS days_late,
    fields[7]::BIGINT AS quantity_ordered,
    fields[8]::DECIMAL(18, 4) AS unit_cost,
    fields[9] AS status,
    line_id
FROM $loaded_extract_lines
WHERE target = 'purchase_orders'
