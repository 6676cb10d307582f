SELECT
    5 AS rule_rank, 'EVALUATE VENDOR' AS rule, 'VENDOR' AS priority,
    vendor_id AS entity_id, vendor_name AS entity_name, on_time_rate_pct AS metric, late_deliveries AS incident_count,
    format(
        'Review {} ({}) or line up a second source: {:.1f}% on time, {:.1f} points short of the 85.0% target, '
            || '{} deliveries late.',
        coalesce(vendor_name, 'n/a'), coalesce(country, 'n/a'), on_time_rate_pct, gap, late_deliveries
    ) AS action
FROM $underperforming_vendors
