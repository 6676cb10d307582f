SELECT
    country,
    count(*) AS vendor_count,
    count(*) FILTER (v.on_time_rate_pct < 85) AS flagged_vendors,
    sum(v.delivered_orders)::BIGINT AS delivered_orders,
    sum(v.late_deliveries)::BIGINT AS late_deliveries,
    round(1000 * sum(v.delivered_orders - v.late_deliveries) / nullif(sum(v.delivered_orders), 0)) / 10
        AS on_time_rate_pct,
    arg_min(vendor_id, row_no) FILTER (v.on_time_rate_pct IS NOT NULL) AS worst_vendor_id
FROM $vendor_performance AS v
GROUP BY country
