WITH entries (section_no, entry_no, entity_id, text) AS (
    SELECT 0, 1, NULL, 'Supply chain exceptions for the week of April 16, 2026, prepared by Supply planning'
    UNION ALL
    SELECT 1, 1, NULL, format(
        '{} products critical or near stockout | {} low or due for reorder | {} vendors under target | '
            || 'mean fill rate {} | {} actions',
        critical_count, low_count, vendor_flags, coalesce(printf('%.1f%%', avg_fill_rate_pct), 'n/a'), action_count
    )
    FROM $executive_summary
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY row_no), product_id::VARCHAR, format(
        '{} | {} | stock {} | {} days of supply | demand {} a week | safety stock {}',
        risk_level, coalesce(product_name, 'n/a'), coalesce(current_stock::VARCHAR, 'n/a'),
        coalesce(printf('%.1f', days_of_supply), 'n/a'), coalesce(weekly_demand_avg::VARCHAR, 'n/a'),
        coalesce(safety_stock::VARCHAR, 'n/a')
    )
    FROM $inventory_risk
    WHERE risk_level != 'OK'
    UNION ALL
    SELECT 3, row_no, vendor_id::VARCHAR, format(
        '{} | {} ({}) | {} on time, target 85.0% | mean delay {} days | {} of {} deliveries late',
        if(on_time_rate_pct >= 85, 'pass', 'fail'), coalesce(vendor_name, 'n/a'), coalesce(country, 'n/a'),
        coalesce(printf('%.1f%%', on_time_rate_pct), 'n/a'), coalesce(printf('%.1f', avg_days_late), 'n/a'),
        late_deliveries, delivered_orders
    )
    FROM $vendor_performance
    UNION ALL
    SELECT 4, row_no, po_id, format(
        '{} | {} | from {} | {} | days late: {} | {}',
        po_id, coalesce(product_name, 'n/a'), coalesce(vendor_name, 'n/a'), status, delay_label, value_label
    )
    FROM $top_late_orders
    UNION ALL
    SELECT 5, row_number() OVER (ORDER BY row_no), product_id::VARCHAR, format(
        '{} | {:.1f}% filled | backorders: {}', coalesce(product_name, 'n/a'), fill_rate_pct, backorder_count
    )
    FROM $fulfillment_rate
    WHERE fill_rate_pct < 90
    UNION ALL
    SELECT 6, action_no, entity_id::VARCHAR, format('{}. {} | {} | {}', action_no, priority, rule, action)
    FROM $recommendations
    UNION ALL
    SELECT 7, 1, NULL, 'End of report.'
),
all_clear (section_no, text) AS (
    VALUES
        (2, 'All clear: no product is short of stock.'),
        (4, 'All clear: no purchase order is significantly late or in transit.'),
        (5, 'All clear: no product is under the fill target.')
)
FROM entries
UNION ALL
SELECT section_no, 1, NULL, text FROM all_clear ANTI JOIN entries USING (section_no)
