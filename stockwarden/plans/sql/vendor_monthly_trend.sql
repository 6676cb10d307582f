WITH months AS (
    SELECT
        vendor_id, date_trunc('month', actual_delivery)::DATE AS month_start,
        count(*) AS delivered_orders, count(*) FILTER (days_late > 0) AS late_deliveries,
        round(1000 * (delivered_orders - late_deliveries) / delivered_orders) / 10 AS on_time_rate_pct
    FROM purchase_orders JOIN vendor_profiles USING (vendor_id)
    WHERE status = 'Delivered' AND actual_delivery IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    this.*,
    round(1000 * sum(past.delivered_orders - past.late_deliveries) / sum(past.delivered_orders)) / 10
        AS trailing_rate_pct,
    max(round(this.on_time_rate_pct - past.on_time_rate_pct, 1))
        FILTER (past.month_start = this.month_start - INTERVAL 1 MONTH) AS change_points
FROM months AS this
JOIN months AS past
    ON past.vendor_id = this.vendor_id
        AND past.month_start BETWEEN this.month_start - INTERVAL 2 MONTH AND this.month_start
GROUP BY ALL
