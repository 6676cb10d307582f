SELECT * EXCLUDE (avg_days_late, row_no), round(85 - on_time_rate_pct, 1) AS gap
FROM $vendor_performance
WHERE on_time_rate_pct < 85
