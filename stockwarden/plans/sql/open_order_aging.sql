SELECT
    vendor_id, vendor_name,
    count(*) FILTER (age <= 0) AS not_due,
    count(*) FILTER (age > 0 AND age < 4) AS overdue_1_3,
    count(*) FILTER (age >= 4 AND age < 15) AS overdue_4_14,
    count(*) FILTER (age >= 15) AS overdue_15_up,
    count(*) - count(age) AS no_date,
    (max(age) FILTER (age > 0))::INTEGER AS oldest_days,
    coalesce(sum(round(quantity_ordered * unit_cost::DECIMAL(38, 4), 2)) FILTER (age > 0), 0)::DECIMAL(28, 2)
        AS overdue_value
FROM (SELECT *, DATE '2026-04-16' - expected_delivery AS age FROM purchase_orders WHERE status = 'In Transit')
JOIN vendor_profiles USING (vendor_id)
GROUP BY vendor_id, vendor_name
