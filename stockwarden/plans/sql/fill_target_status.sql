SELECT * EXCLUDE (row_no), coalesce(fill_rate_pct >= 90, false) AS meets_target FROM $fulfillment_rate
