SELECT
    product_id AS entity_id, product_name AS name, days_of_supply AS value, risk_level AS status,
    printf('%.1fd', days_of_supply) AS label, 14::DOUBLE AS target, 21::DOUBLE AS second_target
FROM $inventory_risk
