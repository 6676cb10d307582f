WITH lines AS (
    SELECT
        *,
        coalesce(
            order_id IS NOT NULL AND ordered_at IS NOT NULL AND quantity_requested >= 0 AND quantity_fulfilled >= 0
                AND product_id IN (SELECT product_id FROM products),
            false
        ) AS usable
    FROM (SELECT *, count(*) AS copies FROM customer_orders GROUP BY ALL)
)
SELECT
    date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE AS month_start,
    sum(copies)::BIGINT AS line_count,
    sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (NOT usable) AS quarantined,
    count(*) FILTER (usable) AS kept,
    sum(if(usable, quantity_requested, 0))::BIGINT AS kept_requested,
    sum(if(usable, quantity_fulfilled, 0))::BIGINT AS kept_fulfilled
FROM lines
GROUP BY 1
