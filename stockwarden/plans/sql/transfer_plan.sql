WITH demand AS (
    SELECT product_id, warehouse_id, sum(quantity_requested) AS sold FROM $recent_order_lines GROUP BY ALL
),
shelves AS (
    SELECT
        product_id, warehouse_id,
        ceil(coalesce(sold, 0) * 14 / 91)::BIGINT - greatest(counted_units, 0) AS lacking,
        counted_units - ceil(coalesce(sold, 0) * 21 / 91)::BIGINT AS spare
    FROM $opening_counts LEFT JOIN demand USING (product_id, warehouse_id)
),
takers AS (
    SELECT *, sum(lacking) OVER (PARTITION BY product_id ORDER BY lacking DESC, warehouse_id) AS reach
    FROM shelves WHERE lacking > 0
),
donors AS (
    SELECT *, sum(spare) OVER (PARTITION BY product_id ORDER BY spare DESC, warehouse_id) AS reach
    FROM shelves WHERE spare > 0
)
SELECT
    product_id, donors.warehouse_id AS from_warehouse_id, takers.warehouse_id AS to_warehouse_id,
    CAST(
        least(donors.reach, takers.reach) - greatest(donors.reach - donors.spare, takers.reach - takers.lacking)
        AS BIGINT
    ) AS units
FROM donors JOIN takers USING (product_id)
WHERE units > 0
