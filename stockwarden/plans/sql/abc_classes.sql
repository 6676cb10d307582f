WITH spent AS (
    SELECT
        product_id,
        coalesce(
            sum(round(quantity_ordered * unit_cost::DECIMAL(38, 4), 2))
                FILTER (status = 'Delivered' AND quantity_ordered > 0 AND unit_cost > 0),
            0
        )::DECIMAL(28, 2) AS spend
    FROM products LEFT JOIN purchase_orders USING (product_id)
    GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER by_spend AS spend_rank, sum(spend) OVER by_spend AS so_far, sum(spend) OVER () AS whole
    FROM spent
    WINDOW by_spend AS (ORDER BY spend DESC, product_id)
)
SELECT
    product_id, spend, spend_rank, so_far::DOUBLE / nullif(whole, 0)::DOUBLE AS cumulative_share,
    if(100 * (so_far - spend) < 80 * whole, 'A', if(100 * (so_far - spend) < 95 * whole, 'B', 'C'))
        AS abc_class,
    risk_level
FROM ranked LEFT JOIN $inventory_risk USING (product_id)
