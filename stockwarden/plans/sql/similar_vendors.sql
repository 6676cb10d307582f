WITH ranges AS (
    SELECT vendor_id, product_id, count(*) OVER (PARTITION BY vendor_id) AS size
    FROM purchase_orders JOIN vendor_profiles USING (vendor_id)
    WHERE status = 'Delivered' AND product_id IS NOT NULL
    GROUP BY vendor_id, product_id
)
SELECT
    one.vendor_id, other.vendor_id AS other_vendor_id, count(*) AS shared_products,
    count(*) / (one.size + other.size - count(*)) AS similarity
FROM ranges AS one JOIN ranges AS other ON one.product_id = other.product_id AND one.vendor_id < other.vendor_id
GROUP BY one.vendor_id, other.vendor_id, one.size, other.size
HAVING similarity >= 0.4
