WITH titles (section_no, title) AS (
    VALUES
        (1, 'Executive summary'), (2, 'Inventory at risk'), (3, 'Vendor scorecard'),
        (4, 'Late and open purchase orders'), (5, 'Products under the fill target'), (6, 'Actions, most urgent first')
)
FROM $weekly_exception_report
UNION ALL
SELECT section_no, 0, NULL, concat_ws(chr(10), '', title, repeat('-', length(title))) FROM titles
UNION ALL
SELECT 7, 0, NULL, ''
