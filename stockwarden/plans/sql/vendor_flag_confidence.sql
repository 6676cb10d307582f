WITH rates AS (
    SELECT *, delivered_orders AS n, 1 - late_deliveries / delivered_orders AS p, 1.959963984540054::DOUBLE AS z
    FROM $vendor_performance
    WHERE delivered_orders > 0
),
ranges AS (
    SELECT
        *,
        100 * (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        100 * z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM rates
)
SELECT
    vendor_id, delivered_orders, on_time_rate_pct,
    greatest(centre - margin, 0) AS low_pct,
    least(centre + margin, 100) AS high_pct,
    CASE WHEN high_pct < 85 THEN 'under target' WHEN low_pct >= 85 THEN 'meets target' ELSE 'unsure' END AS verdict
FROM ranges
