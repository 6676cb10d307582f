WITH shares AS (
    SELECT
        product_id, vendor_id, sum(quantity_ordered) AS units, units / sum(units) OVER (PARTITION BY product_id) AS part
    FROM purchase_orders JOIN products USING (product_id)
    WHERE status = 'Delivered' AND vendor_id IS NOT NULL AND quantity_ordered > 0
    GROUP BY product_id, vendor_id
)
SELECT
    product_id, sum(units)::BIGINT AS total_units, count(*) AS vendor_count,
    first(vendor_id ORDER BY units DESC, vendor_id) AS top_vendor_id, max(part) AS top_share,
    sum(part * part) AS concentration, count(*) = 1 AS single_source
FROM shares
GROUP BY product_id
