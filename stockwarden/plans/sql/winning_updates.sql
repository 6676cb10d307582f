-- The update that decides each changed order's state.
SELECT *, if(actual_delivery < expected_delivery, 0, actual_delivery - expected_delivery)::INTEGER AS days_late
FROM po_updates
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY changed_at DESC, update_id DESC) = 1
