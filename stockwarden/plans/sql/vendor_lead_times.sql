SELECT
    vendor_id, lead_time_days AS quoted_days, count(*) AS delivered_orders, avg(taken) AS mean_days,
    list(taken ORDER BY taken)[(count(*) + 1) // 2] AS median_days,
    list(taken ORDER BY taken)[(9 * count(*) + 9) // 10] AS p90_days,
    max(taken) AS max_days,
    avg((taken > lead_time_days)::INTEGER) AS share_over_quote
FROM (SELECT *, (actual_delivery - order_date)::INTEGER AS taken FROM purchase_orders)
JOIN vendor_profiles USING (vendor_id)
WHERE status = 'Delivered' AND taken >= 0
GROUP BY vendor_id, lead_time_days
