SELECT
    customer_id,
    count(DISTINCT order_id) AS order_count,
    order_count - count(DISTINCT order_id) FILTER (quantity_fulfilled < quantity_requested) AS complete_orders,
    round(1000 * complete_orders / order_count) / 10 AS complete_rate_pct,
    sum(quantity_requested)::BIGINT AS units_requested,
    sum(quantity_fulfilled)::BIGINT AS units_fulfilled,
    round(1000::HUGEINT * units_fulfilled / nullif(units_requested, 0)) / 10 AS fill_rate_pct,
    coalesce(fill_rate_pct < 90, false) AS below_target
FROM (SELECT DISTINCT * FROM customer_orders)
WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
    AND quantity_requested IS NOT NULL AND quantity_fulfilled IS NOT NULL
GROUP BY customer_id
