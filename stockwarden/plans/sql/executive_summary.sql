SELECT
    count(*) FILTER (rule_rank IN (1, 2)) AS critical_count,
    count(*) FILTER (rule_rank IN (3, 4)) AS low_count,
    count(*) FILTER (rule_rank = 5) AS vendor_flags,
    (SELECT round_even(avg(round(10 * fill_rate_pct)), 0) / 10 FROM $fulfillment_rate) AS avg_fill_rate_pct,
    count(*) AS action_count
FROM $recommendations
