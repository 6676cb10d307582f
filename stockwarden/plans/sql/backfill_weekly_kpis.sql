WITH vendor_weeks AS (
    SELECT
        date_trunc('week', actual_delivery)::DATE AS week_start, vendor_id,
        count(*) AS delivered, count(*) FILTER (days_late > 0) AS late
    FROM purchase_orders
    WHERE status = 'Delivered'
    GROUP BY 1, 2
),
product_weeks AS (
    SELECT
        date_trunc('week', ordered_at AT TIME ZONE 'UTC')::DATE AS week_start, product_id,
        sum(coalesce(quantity_requested, 0)) AS requested, sum(coalesce(quantity_fulfilled, 0)) AS fulfilled,
        count(*) FILTER (fulfillment_status ILIKE '%backorder%') AS backorders
    FROM customer_orders
    GROUP BY 1, 2
)
SELECT
    week_start,
    coalesce(sum(delivered), 0)::BIGINT AS delivered_orders,
    coalesce(sum(late), 0)::BIGINT AS late_deliveries,
    round(1000 * sum(delivered - late) / sum(delivered)) / 10 AS on_time_rate_pct,
    count(vendor_id) FILTER (round(1000 * (delivered - late) / delivered) < 850) AS vendor_flags,
    coalesce(sum(requested), 0)::BIGINT AS units_requested,
    coalesce(sum(fulfilled), 0)::BIGINT AS units_fulfilled,
    round(1000 * sum(fulfilled) / nullif(sum(requested), 0)) / 10 AS fill_rate_pct,
    coalesce(sum(backorders), 0)::BIGINT AS backorder_count,
    count(product_id) FILTER (round(1000 * fulfilled / nullif(requested, 0)) < 900) AS low_fill_products
FROM (FROM vendor_weeks UNION ALL BY NAME FROM product_weeks)
WHERE week_start IS NOT NULL
GROUP BY week_start
