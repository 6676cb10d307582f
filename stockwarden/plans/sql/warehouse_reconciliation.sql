SELECT
    product_id,
    count(count_id) AS warehouse_count,
    sum(counted_units)::BIGINT AS counted_stock,
    current_stock AS book_stock,
    counted_stock - book_stock AS difference,
    CASE
        WHEN counted_stock IS NULL THEN 'not counted'
        WHEN book_stock IS NULL THEN 'not in books'
        ELSE ['short', 'match', 'over'][2 + sign(difference)]
    END AS outcome,
    coalesce(counted_stock <= safety_stock AND safety_stock < book_stock, false) AS hidden_critical
FROM $opening_counts FULL JOIN inventory USING (product_id) LEFT JOIN products USING (product_id)
GROUP BY product_id, current_stock, safety_stock
