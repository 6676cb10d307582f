-- Every extract line with its fields and its verdict: skipped, sound, or the reason for rejecting it.
WITH layouts (target, header, kinds) AS (
    VALUES
        ('products', 'product_id,product_name,category,safety_stock,reorder_point', 'long,text,text,long,long'),
        (
            'vendor_profiles',
            'vendor_id,vendor_name,country,lead_time_days,reliability_score',
            'long,text,text,int,real'
        ),
        ('inventory', 'product_id,current_stock,weekly_demand_avg', 'long,long,long'),
        (
            'purchase_orders',
            'po_id,product_id,vendor_id,order_date,expected_delivery,actual_delivery,quantity_ordered,unit_cost,status',
            'text,long,long,day,day,day,long,cost,text'
        ),
        (
            'customer_orders',
            'order_id,product_id,quantity_requested,quantity_fulfilled,fulfillment_status',
            'long,long,long,long,text'
        )
),
cut AS (
    SELECT
        *,
        string_split(header, ',') AS field_names,
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces,
        [nullif(if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN pieces] AS fields
    FROM extract_lines LEFT JOIN layouts USING (target)
),
mistyped AS (
    SELECT line_id, arg_min(field_name, place) AS bad_field
    FROM (
        SELECT
            line_id, unnest(fields) AS field, unnest(field_names) AS field_name,
            unnest(string_split(kinds, ',')) AS kind, generate_subscripts(fields, 1) AS place
        FROM cut
    )
    WHERE field IS NOT NULL AND NOT CASE kind
        WHEN 'long' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'int' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'real' THEN field SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        WHEN 'cost' THEN field SIMILAR TO '-?[0-9]+(\.[0-9]{1,4})?' AND try_cast(field AS DECIMAL(18, 4)) IS NOT NULL
        WHEN 'day' THEN field SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND coalesce(year(try_cast(field AS DATE)), 0) > 0
        ELSE true
    END
    GROUP BY line_id
)
SELECT
    line_id, target, file_name, raw_line, fields, bad_field,
    CASE
        WHEN raw_line IS NULL OR raw_line = '' OR raw_line = header THEN 'skipped'
        WHEN header IS NULL THEN 'target'
        WHEN len(fields) != len(field_names) OR array_to_string(pieces, ',') != raw_line THEN 'shape'
        WHEN fields[1] IS NULL AND target != 'customer_orders' THEN 'key'
        WHEN bad_field IS NOT NULL THEN 'value'
        ELSE 'sound'
    END AS verdict
FROM cut LEFT JOIN mistyped USING (line_id)
