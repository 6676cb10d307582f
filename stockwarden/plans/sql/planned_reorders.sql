SELECT
    3 AS rule_rank, 'PLAN REORDER' AS rule, 'MEDIUM' AS priority,
    product_id AS entity_id, product_name AS entity_name, days_of_supply AS metric, NULL::BIGINT AS incident_count,
    format('Order {} within 5 days: stock lasts {:.1f} days.', coalesce(product_name, 'n/a'), days_of_supply) AS action
FROM $inventory_risk
WHERE risk_level = 'LOW STOCK'
