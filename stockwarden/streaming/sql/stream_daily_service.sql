SELECT
    warehouse_id, (ordered_at AT TIME ZONE 'UTC')::DATE AS order_day, territory,
    count(*) AS line_count,
    sum(coalesce(quantity_requested, 0))::BIGINT AS units_requested,
    sum(coalesce(quantity_fulfilled, 0))::BIGINT AS units_fulfilled,
    round(1000::HUGEINT * units_fulfilled / nullif(units_requested, 0)) / 10 AS fill_rate_pct,
    count(*) FILTER (fulfillment_status ILIKE '%backorder%') AS backorder_count
FROM (SELECT DISTINCT * FROM customer_orders) JOIN warehouses USING (warehouse_id)
WHERE received_at <= ordered_at + INTERVAL 72 HOUR
GROUP BY 1, 2, 3
