SELECT
    4 AS rule_rank, 'REORDER POINT REACHED' AS rule, 'MEDIUM' AS priority,
    product_id AS entity_id, product_name AS entity_name, days_of_supply AS metric, NULL::BIGINT AS incident_count,
    format(
        'Replenish {}: {} units on hand against a reorder point of {} units.',
        coalesce(product_name, 'n/a'), current_stock, reorder_point
    ) AS action
FROM $inventory_risk
WHERE risk_level = 'REORDER NOW'
