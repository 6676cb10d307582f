WITH demand AS (SELECT product_id, sum(quantity_requested) AS units FROM $recent_order_lines GROUP BY product_id)
SELECT
    product_id, weekly_demand_avg, days_of_supply, risk_level,
    round(10 * coalesce(units, 0) / 13) / 10 AS observed_demand,
    round(910::HUGEINT * current_stock / units) / 10 + 0 AS observed_days,
    CASE
        WHEN risk_level = 'CRITICAL' THEN risk_level
        WHEN observed_days <= 21 THEN if(observed_days <= 14, 'STOCKOUT RISK', 'LOW STOCK')
        ELSE if(current_stock <= reorder_point, 'REORDER NOW', 'OK')
    END AS observed_level,
    coalesce(observed_days, 'inf') < coalesce(days_of_supply, 'inf') AS understated
FROM $inventory_risk LEFT JOIN demand USING (product_id)
WHERE observed_level != risk_level
