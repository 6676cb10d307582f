WITH tried (parameter_name, settings) AS (
    VALUES
        ('stockout_days', [14, 7, 21]), ('low_stock_days', [21, 14, 28, 35]), ('late_days', [3, 0, 7, 14]),
        ('on_time_target', [85, 75, 90, 95]), ('fill_target', [90, 85, 95]), ('vendor_grace_days', [0, 1, 3])
),
trials AS (
    SELECT
        *,
        if(parameter_name = 'stockout_days', setting, 14) AS stockout,
        if(parameter_name = 'low_stock_days', setting, 21) AS low_stock,
        if(parameter_name = 'late_days', setting, 3) AS late,
        if(parameter_name = 'on_time_target', setting, 85) AS on_time,
        if(parameter_name = 'fill_target', setting, 90) AS fill,
        if(parameter_name = 'vendor_grace_days', setting, 0) AS grace
    FROM (SELECT parameter_name, unnest(settings) AS setting FROM tried)
),
stock AS (FROM products JOIN inventory USING (product_id)),
listed_orders AS (FROM purchase_orders JOIN vendor_profiles USING (vendor_id)),
counted AS (
    SELECT
        parameter_name,
        setting,
        (
            SELECT count(*) FROM stock WHERE current_stock <= safety_stock OR days_of_supply <= stockout
        ) AS critical_count,
        (
            SELECT count(*) FROM stock
            WHERE (current_stock <= safety_stock OR days_of_supply <= stockout) IS NOT TRUE
                AND (days_of_supply <= low_stock OR current_stock <= reorder_point)
        ) AS low_count,
        (
            SELECT count(*) FROM (
                SELECT round(1000 * sum(if(days_late > grace, 0, 1)) / count(*)) / 10 AS rate
                FROM listed_orders WHERE status = 'Delivered' GROUP BY vendor_id
            ) WHERE rate < on_time
        ) AS vendor_flags,
        (SELECT count(*) FROM $fulfillment_rate WHERE fill_rate_pct < fill) AS low_fill_count,
        (
            SELECT count(*) FROM listed_orders JOIN products USING (product_id)
            WHERE status = 'In Transit' OR (status = 'Delivered' AND days_late > late)
        ) AS late_order_count
    FROM trials
)
SELECT *, critical_count + low_count + vendor_flags + low_fill_count AS action_count FROM counted
