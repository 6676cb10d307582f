WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY rule_rank ORDER BY action_no) > [3, 3, 1, 1, 3, 0][rule_rank] AS folded
    FROM $recommendations
)
SELECT
    (row_number() OVER (ORDER BY min(action_no)))::INTEGER AS card_no,
    rule_rank, priority, folded,
    min(action_no) AS first_action_no,
    count(*) AS action_count,
    array_to_string(list(coalesce(entity_name, 'n/a') ORDER BY action_no)[1:10], ', ') AS names,
    sum(incident_count)::BIGINT AS incident_count
FROM marked
GROUP BY rule_rank, priority, folded, if(folded, 0, action_no)
