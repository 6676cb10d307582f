WITH fresh AS (
    SELECT *, round(70::HUGEINT * current_stock / nullif(weekly_demand_avg, 0)) / 10 AS fresh_days FROM $inventory_risk
)
SELECT
    product_id, days_of_supply AS stored_days, fresh_days, risk_level AS stored_level,
    CASE
        WHEN risk_level = 'CRITICAL' THEN risk_level
        WHEN fresh_days <= 21 THEN if(fresh_days <= 14, 'STOCKOUT RISK', 'LOW STOCK')
        ELSE if(current_stock <= reorder_point, 'REORDER NOW', 'OK')
    END AS fresh_level,
    stored_level != fresh_level AS level_changed
FROM fresh
WHERE (days_of_supply IS NULL) != (fresh_days IS NULL) OR abs(days_of_supply - fresh_days) > 0.05
