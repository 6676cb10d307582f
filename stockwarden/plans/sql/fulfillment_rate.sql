SELECT
    product_id, product_name, category,
    count(order_id) AS total_orders,
    sum(quantity_requested)::BIGINT AS total_requested,
    sum(quantity_fulfilled)::BIGINT AS total_fulfilled,
    round(1000::HUGEINT * total_fulfilled / nullif(total_requested, 0)) / 10 AS fill_rate_pct,
    count(*) FILTER (fulfillment_status ILIKE '%backorder%') AS backorder_count,
    row_number() OVER (ORDER BY fill_rate_pct NULLS FIRST, product_id) AS row_no
FROM customer_orders JOIN products USING (product_id)
GROUP BY product_id, product_name, category
