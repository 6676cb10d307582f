WITH moved AS (
    SELECT product_id, quantity, (moved_at AT TIME ZONE 'UTC')::DATE - DATE '2026-04-16' AS day_no
    FROM (SELECT DISTINCT * FROM stock_movements)
    WHERE day_no BETWEEN 1 AND 56 AND quantity IS NOT NULL
),
day_ends AS (
    SELECT product_id, day_no, current_stock + sum(quantity) OVER (PARTITION BY product_id ORDER BY day_no) AS balance
    FROM moved JOIN inventory USING (product_id)
    WHERE current_stock > 0
),
stockouts AS (SELECT product_id, min(day_no) AS days FROM day_ends WHERE balance <= 0 GROUP BY product_id)
SELECT
    risk_level,
    count(*) AS product_count,
    count(*) FILTER (current_stock <= 0) AS already_out,
    count(*) FILTER (days <= 14) AS ran_out_soon,
    count(days) AS ran_out,
    round(1000 * ran_out / nullif(product_count - already_out, 0)) / 10 AS ran_out_pct,
    avg(days) AS mean_days_to_stockout
FROM $inventory_risk LEFT JOIN stockouts USING (product_id)
WHERE current_stock IS NOT NULL
GROUP BY risk_level
