SELECT
    vendor_id, date_trunc('week', actual_delivery)::DATE AS week_start,
    count(*) AS delivered_orders,
    count(*) FILTER (days_late > 0) AS late_deliveries,
    round(1000 * (delivered_orders - late_deliveries) / delivered_orders) / 10 AS on_time_rate_pct,
    round(10 * sum(days_late) / count(*)) / 10 AS avg_days_late,
    on_time_rate_pct >= 85 AS meets_target
FROM $winning_updates JOIN vendor_profiles USING (vendor_id)
WHERE NOT is_delete AND status = 'Delivered' AND expected_delivery IS NOT NULL AND actual_delivery IS NOT NULL
GROUP BY 1, 2
