SELECT
    risk_level,
    count(*) AS product_count,
    round_even(100 * count(*) / sum(count(*)) OVER (), 0)::INTEGER AS share_pct,
    (sum(count(*)) OVER ())::BIGINT AS total_products
FROM $inventory_risk
GROUP BY risk_level
