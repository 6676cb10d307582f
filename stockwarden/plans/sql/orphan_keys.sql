WITH orphans (link, missing_id, amount) AS (
    SELECT 'inventory.product_id', product_id, current_stock FROM inventory ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'purchase_orders.product_id', product_id, quantity_ordered
    FROM purchase_orders ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'purchase_orders.vendor_id', vendor_id, quantity_ordered
    FROM purchase_orders ANTI JOIN vendor_profiles USING (vendor_id)
    UNION ALL
    SELECT 'customer_orders.product_id', product_id, quantity_requested
    FROM customer_orders ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'products.product_id', product_id, NULL FROM products ANTI JOIN inventory USING (product_id)
)
SELECT link, missing_id, count(*) AS row_count, sum(amount)::BIGINT AS units FROM orphans GROUP BY link, missing_id
