WITH openings AS (FROM $opening_counts),
steps AS (
    SELECT
        product_id, warehouse_id, TIMESTAMP '2026-04-17 00:00:00' AS moment, NULL::BIGINT AS movement_id,
        counted_units AS quantity
    FROM openings
    UNION ALL
    SELECT DISTINCT product_id, warehouse_id, moved_at AT TIME ZONE 'UTC', movement_id, quantity
    FROM stock_movements SEMI JOIN openings USING (product_id, warehouse_id)
    WHERE quantity IS NOT NULL AND moved_at >= TIMESTAMPTZ '2026-04-17 00:00:00+00'
),
balances AS (
    SELECT
        *, sum(quantity) OVER shelf AS balance, row_number() OVER shelf AS place, lead(moment) OVER shelf AS next_moment
    FROM steps
    WINDOW shelf AS (PARTITION BY product_id, warehouse_id ORDER BY moment, movement_id NULLS FIRST)
),
empty AS (
    SELECT *, place - row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY place) AS stretch
    FROM balances
    WHERE balance <= 0
)
SELECT
    product_id, warehouse_id,
    (row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY stretch))::INTEGER AS episode_no,
    min(moment) AS started_at, last(next_moment ORDER BY place) AS ended_at, min(balance)::BIGINT AS lowest_balance
FROM empty
GROUP BY product_id, warehouse_id, stretch
