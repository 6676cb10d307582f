WITH RECURSIVE supplies AS (FROM $rated_supplies),
exposed AS (SELECT DISTINCT product_id FROM supplies WHERE on_time_rate_pct < 85),
offers AS (
    SELECT vendor_id, list(product_id) AS offered
    FROM supplies JOIN exposed USING (product_id)
    WHERE on_time_rate_pct >= 85
    GROUP BY vendor_id
),
picks (pick_no, vendor_id, new_products, covered) AS (
    SELECT 0, NULL::BIGINT, 0::BIGINT, []::BIGINT[]
    UNION ALL
    (
        SELECT pick_no + 1, offers.vendor_id, len(list_distinct(covered || offered)) - len(covered) AS gain,
            list_distinct(covered || offered)
        FROM picks JOIN offers ON NOT list_has_all(covered, offered)
        WHERE pick_no < 10
        ORDER BY gain DESC, offers.vendor_id
        LIMIT 1
    )
)
SELECT
    pick_no, vendor_id, new_products, len(covered) AS covered_products,
    (SELECT count(*) FROM exposed) AS exposed_products
FROM picks
WHERE pick_no > 0
