SELECT
    'vendor' AS subject, vendor_id::VARCHAR AS entity_id, on_time_rate_pct AS metric,
    CASE WHEN metric < 45 THEN 'red' WHEN metric < 60 THEN 'orange' ELSE 'yellow' END AS band
FROM $underperforming_vendors
UNION ALL
SELECT
    'order', po_id, days_late,
    CASE WHEN days_late >= 12 THEN 'red' WHEN days_late >= 10 THEN 'orange' ELSE 'yellow' END
FROM $late_orders
