-- The loaded tables take the names of the stored ones, which the action list then no longer sees.
WITH loaded AS MATERIALIZED (FROM $loaded_extract_lines),
products AS MATERIALIZED (
    SELECT
        fields[1]::BIGINT AS product_id, fields[2] AS product_name, fields[3] AS category,
        fields[4]::BIGINT AS safety_stock, fields[5]::BIGINT AS reorder_point
    FROM loaded WHERE target = 'products'
),
vendor_profiles AS (
    SELECT fields[1]::BIGINT AS vendor_id, fields[2] AS vendor_name, fields[3] AS country
    FROM loaded WHERE target = 'vendor_profiles'
),
customer_orders AS (
    SELECT
        fields[1]::BIGINT AS order_id, fields[2]::BIGINT AS product_id, fields[3]::BIGINT AS quantity_requested,
        fields[4]::BIGINT AS quantity_fulfilled, fields[5] AS fulfillment_status
    FROM loaded WHERE target = 'customer_orders'
),
inventory AS MATERIALIZED (FROM $load_inventory),
purchase_orders AS (FROM $load_purchase_orders)
FROM $recommendations
