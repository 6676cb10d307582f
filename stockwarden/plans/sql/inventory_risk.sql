SELECT
    product_id, product_name, category, safety_stock, reorder_point, current_stock, weekly_demand_avg, days_of_supply,
    coalesce(
        if(current_stock <= safety_stock, 'CRITICAL', NULL),
        if(days_of_supply <= 14, 'STOCKOUT RISK', NULL),
        if(days_of_supply <= 21, 'LOW STOCK', NULL),
        if(current_stock <= reorder_point, 'REORDER NOW', 'OK')
    ) AS risk_level,
    row_number() OVER (ORDER BY days_of_supply NULLS FIRST, product_id) AS row_no
FROM products JOIN inventory USING (product_id)
