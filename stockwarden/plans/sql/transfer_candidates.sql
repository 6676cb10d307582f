WITH shelves AS (
    FROM stock_counts JOIN warehouses USING (warehouse_id)
    WHERE counted_units IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY counted_at DESC, count_id DESC) = 1
)
SELECT
    bare.product_id, bare.warehouse_id,
    count(donor.warehouse_id) OVER (PARTITION BY bare.count_id) AS donor_count,
    donor.warehouse_id AS donor_warehouse_id,
    donor.counted_units AS donor_units,
    if(donor.warehouse_id IS NULL, NULL, coalesce(donor.territory = bare.territory, false)) AS same_territory
FROM shelves AS bare
LEFT JOIN shelves AS donor ON donor.product_id = bare.product_id AND donor.counted_units > 0
WHERE bare.counted_units <= 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY bare.count_id ORDER BY same_territory DESC, donor_units DESC, donor_warehouse_id
)
