SELECT
    risk.product_id, risk_level, days_of_supply,
    count(po_id) AS open_orders,
    count(*) FILTER (expected_delivery < DATE '2026-04-16') AS overdue_orders,
    min(expected_delivery) FILTER (expected_delivery >= DATE '2026-04-16') AS next_arrival,
    (next_arrival - DATE '2026-04-16') - days_of_supply AS gap_days,
    CASE
        WHEN open_orders = 0 THEN 'nothing ordered'
        WHEN gap_days <= 0 THEN 'in time'
        WHEN gap_days > 0 THEN 'too late'
        ELSE 'unknown'
    END AS verdict
FROM $flagged_inventory AS risk
LEFT JOIN purchase_orders AS po ON po.product_id = risk.product_id AND status = 'In Transit'
GROUP BY risk.product_id, risk_level, days_of_supply
