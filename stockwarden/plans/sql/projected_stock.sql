WITH RECURSIVE arrivals AS (
    SELECT
        product_id, ceil((expected_delivery - DATE '2026-04-16') / 7) AS due_week,
        sum(quantity_ordered)::BIGINT AS units
    FROM purchase_orders
    WHERE status = 'In Transit' AND quantity_ordered > 0
    GROUP BY 1, 2
),
weeks (product_id, demand, week_no, arriving, balance) AS (
    SELECT product_id, greatest(weekly_demand_avg, 0), 0, 0::BIGINT, current_stock
    FROM inventory
    WHERE current_stock IS NOT NULL AND weekly_demand_avg IS NOT NULL
    UNION ALL
    SELECT weeks.product_id, demand, week_no + 1, coalesce(units, 0), greatest(balance, 0) + coalesce(units, 0) - demand
    FROM weeks LEFT JOIN arrivals ON arrivals.product_id = weeks.product_id AND due_week = week_no + 1
    WHERE week_no < 8
)
SELECT
    product_id, week_no, DATE '2026-04-16' + 7 * week_no AS week_end, arriving,
    greatest(balance, 0) AS closing_stock, greatest(-balance, 0) AS unmet_demand
FROM weeks
WHERE week_no > 0
