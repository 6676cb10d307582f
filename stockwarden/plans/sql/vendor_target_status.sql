SELECT * EXCLUDE (row_no), coalesce(on_time_rate_pct >= 85, false) AS meets_target FROM $vendor_performance
