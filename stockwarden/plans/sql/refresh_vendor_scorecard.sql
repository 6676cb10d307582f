WITH before AS (FROM $vendor_performance),
merged AS (FROM $merge_po_updates),
after AS (WITH purchase_orders AS (FROM merged) FROM $vendor_performance)
SELECT
    vendor_id,
    coalesce(before.delivered_orders, 0) AS old_delivered,
    coalesce(before.late_deliveries, 0) AS old_late,
    before.on_time_rate_pct AS old_rate,
    coalesce(after.delivered_orders, 0) AS new_delivered,
    coalesce(after.late_deliveries, 0) AS new_late,
    after.on_time_rate_pct AS new_rate,
    if(
        old_rate < 85, if(new_rate < 85, 'still flagged', 'cleared'), if(new_rate < 85, 'newly flagged', 'not flagged')
    ) AS outcome
FROM before FULL JOIN after USING (vendor_id)
