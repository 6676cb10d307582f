SELECT
    product_id,
    date_trunc('week', ordered_at AT TIME ZONE 'UTC')::DATE - days_back AS window_start,
    count(*) AS line_count,
    sum(quantity_requested)::BIGINT AS units_requested,
    sum(quantity_fulfilled)::BIGINT AS units_fulfilled,
    round(1000::HUGEINT * units_fulfilled / units_requested) / 10 AS fill_rate_pct
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM customer_orders)
WHERE product_id IS NOT NULL AND ordered_at IS NOT NULL
    AND quantity_requested IS NOT NULL AND quantity_fulfilled IS NOT NULL
GROUP BY 1, 2
HAVING line_count >= 5 AND units_requested > 0 AND fill_rate_pct < 90
