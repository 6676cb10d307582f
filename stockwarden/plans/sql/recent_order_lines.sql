-- The requests of the last 13 whole weeks before the report date.
FROM customer_orders
WHERE quantity_requested > 0 AND (ordered_at AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-01-12' AND DATE '2026-04-12'
