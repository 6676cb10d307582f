WITH lines AS (
    SELECT
        *, ordered_at > lag(ordered_at) OVER (PARTITION BY product_id ORDER BY ordered_at) + INTERVAL 168 HOUR AS begins
    FROM customer_orders
    WHERE product_id IS NOT NULL AND ordered_at IS NOT NULL AND fulfillment_status ILIKE '%backorder%'
)
SELECT
    product_id, min(ordered_at) AT TIME ZONE 'UTC' AS first_at, max(ordered_at) AT TIME ZONE 'UTC' AS last_at,
    count(*) AS line_count, sum(greatest(quantity_requested - quantity_fulfilled, 0))::BIGINT AS units_short
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY product_id ORDER BY ordered_at) AS burst FROM lines)
GROUP BY product_id, burst
HAVING count(*) >= 2
