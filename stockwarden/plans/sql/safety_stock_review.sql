WITH weekly AS (
    SELECT product_id, week_no, sum(units) AS units
    FROM (
        SELECT product_id, unnest(range(52)) AS week_no, 0 AS units FROM products
        UNION ALL
        SELECT product_id, floor(((ordered_at AT TIME ZONE 'UTC')::DATE - DATE '2025-04-14') / 7), quantity_requested
        FROM customer_orders
        WHERE quantity_requested > 0
    )
    WHERE week_no BETWEEN 0 AND 51
    GROUP BY product_id, week_no
),
demand AS (SELECT product_id, avg(units) AS demand_mean, stddev_pop(units) AS demand_sd FROM weekly GROUP BY 1),
leads AS (
    SELECT
        product_id, avg((actual_delivery - order_date) / 7) AS lead_mean,
        stddev_pop((actual_delivery - order_date) / 7) AS lead_sd
    FROM purchase_orders
    WHERE status = 'Delivered' AND actual_delivery >= order_date
    GROUP BY product_id
)
SELECT
    product_id, demand_mean, demand_sd, lead_mean, lead_sd,
    1.28 * sqrt(lead_mean * demand_sd ^ 2 + demand_mean ^ 2 * lead_sd ^ 2) AS suggested_stock,
    safety_stock, safety_stock < suggested_stock AS too_low
FROM products JOIN demand USING (product_id) LEFT JOIN leads USING (product_id)
