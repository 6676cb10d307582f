WITH balances AS (
    SELECT
        *,
        (current_stock + sum(quantity) OVER (PARTITION BY product_id ORDER BY moved_at, movement_id))::BIGINT AS balance
    FROM (SELECT DISTINCT * FROM stock_movements) JOIN inventory USING (product_id) JOIN products USING (product_id)
    WHERE quantity IS NOT NULL AND moved_at >= TIMESTAMPTZ '2026-04-17 00:00:00+00'
)
SELECT
    movement_id, product_id, balances.moved_at AT TIME ZONE 'UTC' AS moved_at,
    if(balance <= safety_stock, 'critical', 'recovered') AS alert, balance, safety_stock
FROM balances
QUALIFY (balance <= safety_stock) != (
    lag(balance, 1, current_stock) OVER (PARTITION BY product_id ORDER BY balances.moved_at, movement_id)
        <= safety_stock
)
