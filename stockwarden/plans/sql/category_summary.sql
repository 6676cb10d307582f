SELECT
    grouping(p.category) = 1 AS is_total,
    p.category,
    count(*) AS product_count,
    count(*) FILTER (risk_level IN ('CRITICAL', 'STOCKOUT RISK')) AS critical_count,
    count(*) FILTER (risk_level IN ('LOW STOCK', 'REORDER NOW')) AS low_count,
    count(*) FILTER (fill_rate_pct < 90) AS low_fill_count,
    coalesce(sum(f.backorder_count), 0)::BIGINT AS backorder_count,
    avg(fill_rate_pct) AS avg_fill_rate_pct,
    100 * coalesce(sum(total_fulfilled), 0) / nullif(sum(total_requested), 0) AS pooled_fill_rate_pct
FROM products AS p
LEFT JOIN $inventory_risk AS r USING (product_id)
LEFT JOIN $fulfillment_rate AS f USING (product_id)
GROUP BY ROLLUP (p.category)
