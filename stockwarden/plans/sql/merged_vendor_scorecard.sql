WITH RECURSIVE links AS (
    SELECT unnest([vendor_id, other_vendor_id]) AS one, unnest([other_vendor_id, vendor_id]) AS other
    FROM $duplicate_vendors
),
reachable (vendor_id, reached) AS (
    SELECT one, one FROM links
    UNION
    SELECT vendor_id, other FROM reachable JOIN links ON reached = one
),
firms AS (SELECT vendor_id, min(reached) AS firm_id FROM reachable GROUP BY vendor_id),
totals AS (
    SELECT
        firm_id,
        count(*) AS registrations,
        count(*) FILTER (on_time_rate_pct < 85) AS flagged_registrations,
        coalesce(sum(delivered_orders), 0)::BIGINT AS delivered_orders,
        coalesce(sum(late_deliveries), 0)::BIGINT AS late_deliveries
    FROM firms LEFT JOIN $vendor_performance USING (vendor_id)
    GROUP BY firm_id
)
SELECT
    *,
    round(1000 * (delivered_orders - late_deliveries) / nullif(delivered_orders, 0)) / 10 AS on_time_rate_pct,
    coalesce(on_time_rate_pct < 85, false) AS flagged
FROM totals
