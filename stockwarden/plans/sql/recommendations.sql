SELECT row_number() OVER (ORDER BY rule_rank, metric NULLS FIRST, entity_id) AS action_no, *
FROM (
    FROM $emergency_reorders
    UNION ALL FROM $stockout_reorders
    UNION ALL FROM $planned_reorders
    UNION ALL FROM $routine_reorders
    UNION ALL FROM $vendor_evaluations
    UNION ALL FROM $fill_improvements
)
