SELECT
    2 AS rule_rank, 'REORDER NOW' AS rule, 'HIGH' AS priority,
    product_id AS entity_id, product_name AS entity_name, days_of_supply AS metric, NULL::BIGINT AS incident_count,
    format(
        'Order {} now: stock lasts {:.1f} days at {} units a week.',
        coalesce(product_name, 'n/a'), days_of_supply, coalesce(weekly_demand_avg::VARCHAR, 'n/a')
    ) AS action
FROM $inventory_risk
WHERE risk_level = 'STOCKOUT RISK'
