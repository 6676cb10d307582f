SELECT
    po_id, po.product_id, vendor_id,
    count(order_day) AS line_count,
    count(*) FILTER (backordered) AS backorder_count,
    coalesce(sum(missing) FILTER (backordered AND missing > 0), 0)::BIGINT AS units_short
FROM purchase_orders AS po
LEFT JOIN (
    SELECT
        product_id, (ordered_at AT TIME ZONE 'UTC')::DATE AS order_day,
        fulfillment_status ILIKE '%backorder%' AS backordered, quantity_requested - quantity_fulfilled AS missing
    FROM customer_orders
) AS line ON line.product_id = po.product_id AND order_day > expected_delivery AND order_day <= actual_delivery
WHERE status = 'Delivered' AND po.product_id IS NOT NULL AND actual_delivery - expected_delivery > 3
GROUP BY po_id, po.product_id, vendor_id
