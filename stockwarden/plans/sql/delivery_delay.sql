SELECT * REPLACE (
    if(actual_delivery < expected_delivery, 0, actual_delivery - expected_delivery)::INTEGER AS days_late
)
FROM purchase_orders
