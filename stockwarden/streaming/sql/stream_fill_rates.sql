SELECT * EXCLUDE (product_name, category, row_no), coalesce(fill_rate_pct < 90, false) AS below_target
FROM $fulfillment_rate
