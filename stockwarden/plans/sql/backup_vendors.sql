WITH supplies AS (FROM $rated_supplies)
SELECT
    weak.product_id, weak.vendor_id, weak.on_time_rate_pct,
    count(backup.vendor_id) AS candidate_count,
    first(backup.vendor_id ORDER BY backup.on_time_rate_pct DESC, backup.deliveries DESC, backup.vendor_id)
        AS backup_vendor_id,
    max(backup.on_time_rate_pct) AS backup_rate_pct
FROM supplies AS weak
LEFT JOIN supplies AS backup ON backup.product_id = weak.product_id AND backup.on_time_rate_pct >= 85
WHERE weak.on_time_rate_pct < 85
GROUP BY 1, 2, 3
