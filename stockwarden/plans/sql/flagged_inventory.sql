SELECT * EXCLUDE (row_no) FROM $inventory_risk WHERE risk_level != 'OK'
