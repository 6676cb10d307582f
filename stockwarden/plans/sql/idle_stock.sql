WITH sales AS (
    SELECT product_id, max(order_day) AS last_ordered
    FROM (SELECT *, (ordered_at AT TIME ZONE 'UTC')::DATE AS order_day FROM customer_orders)
    WHERE quantity_requested > 0 AND order_day <= DATE '2026-04-16'
    GROUP BY product_id
),
costs AS (
    SELECT product_id, sum(quantity_ordered * unit_cost::DECIMAL(38, 4))::DOUBLE / sum(quantity_ordered) AS mean_cost
    FROM purchase_orders
    WHERE status = 'Delivered' AND quantity_ordered > 0 AND unit_cost > 0
    GROUP BY product_id
)
SELECT
    product_id,
    CASE
        WHEN last_ordered IS NULL OR DATE '2026-04-16' - last_ordered > 90 THEN 'idle'
        WHEN days_of_supply > 180 THEN 'excess'
    END AS finding,
    current_stock, days_of_supply, last_ordered, current_stock * mean_cost AS stock_value
FROM inventory LEFT JOIN sales USING (product_id) LEFT JOIN costs USING (product_id)
WHERE current_stock > 0 AND finding IS NOT NULL
