SELECT
    6 AS rule_rank, 'IMPROVE FILL RATE' AS rule, 'MEDIUM' AS priority,
    product_id AS entity_id, product_name AS entity_name, fill_rate_pct AS metric, backorder_count AS incident_count,
    format(
        'Check deliveries and safety stock of {}: {:.1f}% of demand filled, {} line(s) backordered.',
        coalesce(product_name, 'n/a'), fill_rate_pct, backorder_count
    ) AS action
FROM $low_fill_products
