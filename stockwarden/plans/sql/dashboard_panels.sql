SELECT 'inventory' AS panel, row_number() OVER (ORDER BY value NULLS FIRST, entity_id) AS bar_no, *
FROM $inventory_health
UNION ALL
SELECT
    'vendors', row_no, vendor_id, vendor_name, on_time_rate_pct, if(on_time_rate_pct >= 85, 'pass', 'fail'),
    printf('%.1f%%', on_time_rate_pct), 85, NULL
FROM $vendor_performance
UNION ALL
SELECT
    'fill', row_no, product_id, product_name, fill_rate_pct, if(fill_rate_pct >= 90, 'pass', 'fail'), NULL, 90, NULL
FROM $fulfillment_rate
UNION ALL
SELECT
    'tiers', row_number() OVER (ORDER BY product_count DESC, risk_level), NULL, risk_level, product_count, risk_level,
    share_pct || '%', NULL, NULL
FROM $risk_distribution
