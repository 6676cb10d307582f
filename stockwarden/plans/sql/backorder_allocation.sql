WITH demand AS (
    SELECT
        product_id, order_id, sum(quantity_requested - quantity_fulfilled)::BIGINT AS shortfall,
        sum(shortfall) OVER (PARTITION BY product_id ORDER BY min(ordered_at), order_id) AS last_unit
    FROM (SELECT DISTINCT * FROM customer_orders)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND ordered_at IS NOT NULL
        AND fulfillment_status ILIKE '%backorder%' AND quantity_requested > quantity_fulfilled
    GROUP BY product_id, order_id
),
supply AS (
    SELECT *, sum(quantity_ordered) OVER (PARTITION BY product_id ORDER BY expected_delivery, po_id) AS reach
    FROM purchase_orders
    WHERE status = 'In Transit' AND quantity_ordered > 0 AND expected_delivery IS NOT NULL
),
available AS (SELECT product_id, max(reach) AS units FROM supply GROUP BY product_id)
SELECT
    demand.product_id, order_id, shortfall,
    least(shortfall, greatest(coalesce(units, 0) - (last_unit - shortfall), 0))::BIGINT AS allocated,
    po_id, expected_delivery AS promised_date
FROM demand
LEFT JOIN available ON available.product_id = demand.product_id
LEFT JOIN supply
    ON supply.product_id = demand.product_id AND last_unit > reach - quantity_ordered AND last_unit <= reach
