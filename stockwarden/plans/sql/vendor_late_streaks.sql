WITH deliveries AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY vendor_id ORDER BY actual_delivery, po_id) AS place,
        count(*) OVER (PARTITION BY vendor_id) AS last_place
    FROM purchase_orders JOIN vendor_profiles USING (vendor_id)
    WHERE status = 'Delivered' AND actual_delivery IS NOT NULL
),
late AS (
    SELECT *, place - row_number() OVER (PARTITION BY vendor_id ORDER BY place) AS run
    FROM deliveries
    WHERE days_late > 0
)
SELECT
    vendor_id, arg_min(po_id, place) AS first_po_id,
    min(actual_delivery) AS first_date, max(actual_delivery) AS last_date,
    count(*) AS streak_length, sum(days_late)::BIGINT AS total_days_late, bool_or(place = last_place) AS ongoing
FROM late
GROUP BY vendor_id, run
HAVING count(*) >= 2
