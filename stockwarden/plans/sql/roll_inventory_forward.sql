WITH moved AS (
    SELECT product_id, sum(quantity) AS net, round(sum(if(kind = 'issue', -quantity, 0)) / 8)::BIGINT AS demand
    FROM (SELECT DISTINCT * FROM stock_movements)
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL
        AND (moved_at AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-04-17' AND DATE '2026-06-11'
    GROUP BY product_id
)
SELECT *, 'kept' AS origin FROM inventory ANTI JOIN moved USING (product_id)
UNION ALL
SELECT
    moved.product_id,
    (coalesce(current_stock, 0) + net)::BIGINT AS stock,
    demand,
    round(70::HUGEINT * stock / nullif(demand, 0)) / 10 + 0,
    if(inventory.product_id IS NULL, 'inserted', 'updated')
FROM moved LEFT JOIN inventory ON inventory.product_id = moved.product_id
