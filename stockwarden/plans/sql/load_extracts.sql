SELECT
    line.target,
    count(*) AS line_count,
    count(*) FILTER (verdict = 'skipped') AS skipped,
    count(*) FILTER (verdict NOT IN ('skipped', 'sound')) AS rejected,
    count(*) FILTER (verdict = 'sound' AND kept.line_id IS NULL) AS superseded,
    count(kept.line_id) AS loaded
FROM $parsed_extract_lines AS line
LEFT JOIN $loaded_extract_lines AS kept ON kept.line_id = line.line_id
GROUP BY line.target
