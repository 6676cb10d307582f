WITH delivered AS (
    SELECT
        *,
        date_trunc('quarter', order_date)::DATE AS quarter_start,
        round(quantity_ordered * unit_cost::DECIMAL(38, 4), 2) AS amount
    FROM purchase_orders JOIN products USING (product_id) JOIN vendor_profiles USING (vendor_id)
    WHERE status = 'Delivered'
)
SELECT
    grouping(country, category, quarter_start)::INTEGER AS rolled_up,
    country, category, quarter_start,
    count(*) AS order_count,
    count(DISTINCT vendor_id) AS vendor_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS spend,
    coalesce(sum(amount) FILTER (days_late > 3), 0)::DECIMAL(28, 2) AS late_spend
FROM delivered
GROUP BY CUBE (country, category, quarter_start)
HAVING count(*) > 0
