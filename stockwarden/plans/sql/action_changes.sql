WITH merged AS MATERIALIZED (FROM $merge_po_updates),
rolled AS MATERIALIZED (FROM $roll_inventory_forward),
before AS (SELECT *, if(rule_rank = 5, 'vendor', 'stock') AS subject FROM $recommendations WHERE rule_rank <= 5),
after AS (
    WITH purchase_orders AS (FROM merged), inventory AS (FROM rolled)
    SELECT *, if(rule_rank = 5, 'vendor', 'stock') AS subject FROM $recommendations WHERE rule_rank <= 5
)
SELECT
    subject, entity_id,
    before.rule_rank AS old_rule_rank, before.metric AS old_metric,
    after.rule_rank AS new_rule_rank, after.metric AS new_metric,
    CASE
        WHEN old_rule_rank IS NULL THEN 'new'
        WHEN new_rule_rank IS NULL THEN 'resolved'
        ELSE ['escalated', 'open', 'eased'][2 + sign(new_rule_rank - old_rule_rank)]
    END AS outcome
FROM before FULL JOIN after USING (subject, entity_id)
