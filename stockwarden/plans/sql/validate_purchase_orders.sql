WITH failures (po_id, check_name) AS (
    SELECT po_id, 'unknown_product' FROM purchase_orders ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT po_id, 'unknown_vendor' FROM purchase_orders ANTI JOIN vendor_profiles USING (vendor_id)
    UNION ALL
    SELECT po_id, 'unknown_status' FROM purchase_orders
    WHERE status IS NULL OR status NOT IN ('Delivered', 'In Transit', 'Cancelled')
    UNION ALL
    SELECT po_id, 'bad_amount' FROM purchase_orders
    WHERE coalesce(quantity_ordered, 0) <= 0 OR coalesce(unit_cost, 0) <= 0
    UNION ALL
    SELECT po_id, 'missing_date' FROM purchase_orders
    WHERE order_date IS NULL OR expected_delivery IS NULL OR (status = 'Delivered' AND actual_delivery IS NULL)
    UNION ALL
    SELECT po_id, 'date_order' FROM purchase_orders WHERE least(expected_delivery, actual_delivery) < order_date
    UNION ALL
    SELECT po_id, 'stale_delay' FROM purchase_orders
    WHERE actual_delivery - expected_delivery IS NOT NULL
        AND days_late IS DISTINCT FROM greatest(actual_delivery - expected_delivery, 0)
    UNION ALL
    SELECT DISTINCT later.po_id, 'double_entry'
    FROM purchase_orders AS later
    JOIN purchase_orders AS earlier USING (product_id, vendor_id, order_date, quantity_ordered, unit_cost)
    WHERE earlier.po_id < later.po_id
)
SELECT *, (count(*) OVER (PARTITION BY po_id))::INTEGER AS failed_checks FROM failures
