WITH deliveries AS (
    SELECT product_id, count(*) AS delivered, count(*) FILTER (coalesce(days_late, 0) <= 0) AS punctual
    FROM purchase_orders
    WHERE status = 'Delivered'
    GROUP BY product_id
)
SELECT
    product_id, fill_rate_pct, backorder_count,
    coalesce(delivered, 0) AS delivered_orders,
    round(1000 * punctual / delivered) / 10 AS on_time_rate_pct,
    if(weekly_demand_avg > 0, round(70::HUGEINT * safety_stock / weekly_demand_avg) / 10, NULL) AS safety_days,
    if(
        on_time_rate_pct < 85,
        if(safety_days < 14, 'both', 'vendor delays'),
        if(safety_days < 14, 'safety stock', 'unexplained')
    ) AS cause
FROM $low_fill_products
JOIN products USING (product_id)
LEFT JOIN inventory USING (product_id)
LEFT JOIN deliveries USING (product_id)
