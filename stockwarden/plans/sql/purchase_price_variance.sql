WITH priced AS (
    SELECT
        *,
        quantile_disc(unit_cost, 0.5) OVER (PARTITION BY product_id) AS usual,
        unit_cost >= 5 * usual::DECIMAL(38, 4) OR usual >= 5 * unit_cost::DECIMAL(38, 4) AS suspect
    FROM purchase_orders
    WHERE status = 'Delivered' AND quantity_ordered > 0 AND unit_cost > 0 AND product_id IS NOT NULL
)
SELECT
    vendor_id,
    count(*) FILTER (NOT suspect) AS priced_orders,
    count(*) FILTER (suspect) AS suspect_orders,
    round(sum(if(suspect, 0, quantity_ordered) * unit_cost::DECIMAL(38, 4)), 2)::DECIMAL(28, 2) AS spend,
    round(sum(if(suspect, 0, quantity_ordered) * (unit_cost::DECIMAL(38, 4) - usual)), 2)::DECIMAL(28, 2) AS variance
FROM priced JOIN vendor_profiles USING (vendor_id)
GROUP BY vendor_id
