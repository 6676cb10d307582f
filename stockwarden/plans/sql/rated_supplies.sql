-- Each listed vendor and product with a delivery between them, and the vendor's on-time rate.
SELECT product_id, vendor_id, on_time_rate_pct, count(*) AS deliveries
FROM purchase_orders JOIN products USING (product_id) JOIN $vendor_performance USING (vendor_id)
WHERE status = 'Delivered'
GROUP BY ALL
