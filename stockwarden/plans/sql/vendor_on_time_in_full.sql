WITH deliveries AS (
    SELECT
        vendor_id,
        coalesce(days_late, 0) <= 0 AS punctual,
        quantity_ordered <= (
            SELECT sum(quantity) FROM (SELECT DISTINCT * FROM stock_movements) AS moved
            WHERE moved.po_id = book.po_id AND kind = 'receipt'
        ) AS whole
    FROM $merge_po_updates AS book JOIN vendor_profiles USING (vendor_id)
    WHERE status = 'Delivered' AND actual_delivery > DATE '2026-04-16' AND quantity_ordered > 0
)
SELECT
    vendor_id,
    count(*) AS delivered_orders,
    count(*) FILTER (punctual) AS on_time,
    count(*) FILTER (whole) AS in_full,
    round(1000 * count(*) FILTER (punctual AND whole) / count(*)) / 10 AS on_time_in_full_pct
FROM deliveries
GROUP BY vendor_id
