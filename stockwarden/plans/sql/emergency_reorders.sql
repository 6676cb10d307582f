SELECT
    1 AS rule_rank, 'EMERGENCY REORDER' AS rule, 'URGENT' AS priority,
    product_id AS entity_id, product_name AS entity_name, days_of_supply AS metric, NULL::BIGINT AS incident_count,
    format(
        'Order {} today: {} units on hand ({} days) against a safety stock of {} units.',
        coalesce(product_name, 'n/a'), current_stock, coalesce(printf('%.1f', days_of_supply), 'n/a'), safety_stock
    ) AS action
FROM $inventory_risk
WHERE risk_level = 'CRITICAL'
