WITH valued AS (
    SELECT
        vendor_id, product_id, status, days_late,
        coalesce(round(quantity_ordered * unit_cost::DECIMAL(38, 4), 2), 0) AS amount,
        status = 'In Transit' AS is_open,
        is_open AND risk_level IN ('CRITICAL', 'STOCKOUT RISK') AS is_urgent
    FROM purchase_orders JOIN vendor_profiles USING (vendor_id) LEFT JOIN $inventory_risk USING (product_id)
)
SELECT
    vendor_id,
    count(*) FILTER (is_open) AS open_orders,
    sum(if(is_open, amount, 0))::DECIMAL(28, 2) AS open_value,
    count(DISTINCT product_id) FILTER (is_urgent) AS urgent_products,
    sum(if(is_urgent, amount, 0))::DECIMAL(28, 2) AS urgent_value,
    avg(if(days_late > 0, 1, 0)) FILTER (status = 'Delivered') AS late_share,
    urgent_value * late_share AS value_at_risk
FROM valued
GROUP BY vendor_id
HAVING open_orders > 0
