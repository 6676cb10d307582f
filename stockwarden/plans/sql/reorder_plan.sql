WITH last_purchase AS (
    FROM purchase_orders JOIN vendor_profiles USING (vendor_id)
    WHERE status = 'Delivered' AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC, po_id DESC) = 1
),
inbound AS (
    SELECT product_id, sum(quantity_ordered)::BIGINT AS units
    FROM purchase_orders
    WHERE status = 'In Transit' AND quantity_ordered > 0
    GROUP BY product_id
)
SELECT
    product_id, risk_level, vendor_id, lead_time_days, unit_cost,
    coalesce(units, 0) AS on_order,
    greatest(
        coalesce(reorder_point, 0) + ceil(coalesce(weekly_demand_avg * lead_time_days, 0) / 7)::BIGINT
            - coalesce(current_stock, 0) - on_order,
        0
    ) AS order_quantity,
    round(order_quantity * unit_cost::DECIMAL(38, 4), 2)::DECIMAL(18, 2) AS order_value
FROM $flagged_inventory
LEFT JOIN last_purchase USING (product_id)
LEFT JOIN inbound USING (product_id)
