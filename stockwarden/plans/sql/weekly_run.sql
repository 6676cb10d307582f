SELECT *, DATE '2026-04-16' AS report_date
FROM (
    SELECT 'inventory_risk' AS output_name, count(*) AS row_count FROM $inventory_risk
    UNION ALL SELECT 'vendor_performance', count(*) FROM $vendor_performance
    UNION ALL SELECT 'late_orders', count(*) FROM $late_orders
    UNION ALL SELECT 'fulfillment_rate', count(*) FROM $fulfillment_rate
    UNION ALL SELECT 'recommendations', count(*) FROM $recommendations
    UNION ALL SELECT 'executive_summary', 1
    UNION ALL SELECT 'dashboard_panels', count(*) FROM $dashboard_panels
    UNION ALL SELECT 'weekly_exception_report', count(*) FROM $weekly_exception_report
)
