SELECT * REPLACE (round(70::HUGEINT * current_stock / nullif(weekly_demand_avg, 0)) / 10 + 0 AS days_of_supply)
FROM inventory
