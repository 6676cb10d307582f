WITH counts AS (
    SELECT
        *, lag(count_id) OVER shelf AS previous_count_id, lag(counted_at) OVER shelf AS previous_at,
        lag(counted_units) OVER shelf AS previous_units
    FROM stock_counts
    WHERE counted_units IS NOT NULL
    WINDOW shelf AS (PARTITION BY product_id, warehouse_id ORDER BY counted_at, count_id)
)
SELECT
    count_id, counts.product_id, counts.warehouse_id, previous_count_id,
    coalesce(sum(quantity), 0)::BIGINT AS net_movement,
    previous_units + net_movement AS expected_units,
    counted_units,
    counted_units - expected_units AS unexplained_units
FROM counts
LEFT JOIN (SELECT DISTINCT * FROM stock_movements) AS moved
    ON moved.product_id = counts.product_id AND moved.warehouse_id = counts.warehouse_id
        AND moved_at > previous_at AND moved_at <= counted_at
WHERE previous_count_id IS NOT NULL
GROUP BY count_id, counts.product_id, counts.warehouse_id, previous_count_id, previous_units, counted_units
