SELECT *, 'kept' AS origin FROM purchase_orders ANTI JOIN po_updates USING (po_id)
UNION ALL
SELECT
    po_id, product_id, vendor_id, order_date, expected_delivery, actual_delivery, days_late, quantity_ordered,
    unit_cost, status, if(po_id IN (SELECT po_id FROM purchase_orders), 'updated', 'inserted')
FROM $winning_updates
WHERE NOT is_delete
