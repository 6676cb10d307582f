WITH first_promises AS (
    SELECT po_id, expected_delivery AS first_promise
    FROM (FROM purchase_orders UNION ALL BY NAME FROM po_updates WHERE NOT is_delete)
    WHERE expected_delivery IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY changed_at NULLS FIRST, update_id) = 1
)
SELECT
    vendor_id,
    count(*) AS delivered_orders,
    count(*) FILTER (expected_delivery > first_promise) AS pushed_orders,
    round(1000 * count(*) FILTER (coalesce(days_late, 0) <= 0) / count(*)) / 10 AS on_time_rate_pct,
    round(1000 * count(*) FILTER (actual_delivery <= first_promise) / count(*)) / 10 AS first_promise_rate_pct,
    on_time_rate_pct >= 85 AND first_promise_rate_pct < 85 AS masked
FROM $merge_po_updates JOIN first_promises USING (po_id) JOIN vendor_profiles USING (vendor_id)
WHERE status = 'Delivered' AND actual_delivery > DATE '2026-04-16' AND expected_delivery IS NOT NULL
GROUP BY vendor_id
