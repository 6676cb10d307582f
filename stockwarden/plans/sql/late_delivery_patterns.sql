WITH shipments AS (
    SELECT
        country, category, month(expected_delivery)::INTEGER AS due_month,
        5 * (expected_delivery - order_date) < 4::BIGINT * lead_time_days AS rushed, days_late > 0 AS late,
        count(*) OVER () AS all_orders, count(*) FILTER (days_late > 0) OVER () AS all_late
    FROM purchase_orders JOIN products USING (product_id) JOIN vendor_profiles USING (vendor_id)
    WHERE status = 'Delivered' AND days_late IS NOT NULL
),
patterns AS (
    SELECT
        country, category, due_month, rushed, all_orders, all_late,
        4 - bit_count(grouping(country, category, due_month, rushed)) AS fixed,
        count(*) AS delivered_orders, count(*) FILTER (late) AS late_deliveries
    FROM shipments
    GROUP BY all_orders, all_late, CUBE (country, category, due_month, rushed)
)
SELECT
    country, category, due_month, rushed, delivered_orders, late_deliveries,
    (late_deliveries * all_orders) / (delivered_orders * all_late) AS lift
FROM patterns
WHERE fixed BETWEEN 1 AND 3
    AND fixed = list_count([country, category, due_month::VARCHAR, rushed::VARCHAR])
    AND delivered_orders >= 30 AND all_late > 0 AND 2 * late_deliveries * all_orders >= 3 * delivered_orders * all_late
