SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'vendor_profiles', count(*) FROM vendor_profiles
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
UNION ALL SELECT 'customer_orders', count(*) FROM customer_orders
