WITH named AS (SELECT *, lower(regexp_replace(vendor_name, '[^A-Za-z0-9]', '', 'g')) AS folded FROM vendor_profiles)
SELECT
    one.vendor_id, other.vendor_id AS other_vendor_id, one.country, one.vendor_name,
    other.vendor_name AS other_vendor_name, levenshtein(one.folded, other.folded)::INTEGER AS distance
FROM named AS one JOIN named AS other ON one.country = other.country AND one.vendor_id < other.vendor_id
WHERE one.folded != '' AND other.folded != '' AND distance <= 1
