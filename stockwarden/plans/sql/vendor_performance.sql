SELECT
    vendor_id, vendor_name, country,
    count(*) FILTER (status = 'Delivered') AS delivered_orders,
    count(*) FILTER (status = 'Delivered' AND days_late > 0) AS late_deliveries,
    round(1000 * (delivered_orders - late_deliveries) / nullif(delivered_orders, 0)) / 10 AS on_time_rate_pct,
    round(avg(10::BIGINT * days_late) FILTER (status = 'Delivered')) / 10 + 0 AS avg_days_late,
    row_number() OVER (ORDER BY on_time_rate_pct NULLS FIRST, vendor_id) AS row_no
FROM purchase_orders JOIN vendor_profiles USING (vendor_id)
GROUP BY vendor_id, vendor_name, country
