SELECT
    product_id, product_name, category, risk_level, current_stock, safety_stock, weekly_demand_avg, days_of_supply,
    if(reorder_point < current_stock, 0, reorder_point - current_stock) AS units_short
FROM $inventory_risk
WHERE risk_level IN ('CRITICAL', 'STOCKOUT RISK')
