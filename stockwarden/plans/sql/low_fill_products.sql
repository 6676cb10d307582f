SELECT * EXCLUDE (row_no) FROM $fulfillment_rate WHERE fill_rate_pct < 90
