-- The last completed count of each shelf before the books close.
FROM stock_counts
WHERE counted_units IS NOT NULL AND counted_at < TIMESTAMPTZ '2026-04-17 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY counted_at DESC, count_id DESC) = 1
