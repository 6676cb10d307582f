SELECT line_id, target, file_name, verdict AS reason, if(verdict = 'value', bad_field, NULL) AS bad_field, raw_line
FROM $parsed_extract_lines
WHERE verdict NOT IN ('skipped', 'sound')
