WITH figures AS (
    SELECT 'products' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM products
    UNION ALL BY NAME
    SELECT 'vendor_profiles' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM vendor_profiles
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM inventory
    UNION ALL BY NAME
    SELECT 'purchase_orders' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM purchase_orders
    UNION ALL BY NAME
    SELECT 'customer_orders' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM customer_orders
)
SELECT
    table_name, column_name, row_count, row_count - counts[1] AS null_count, counts[2] AS distinct_count,
    counts[2] = row_count AS is_unique
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
JOIN $table_counts USING (table_name)
