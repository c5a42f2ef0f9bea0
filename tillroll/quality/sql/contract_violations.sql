WITH examined AS (
    SELECT *,
           CASE WHEN column_name IN ('invoice_no', 'stock_code', 'customer_id') AND length(raw_value) > 20
                  OR column_name = 'description' AND length(raw_value) > 150
                  OR column_name = 'country' AND length(raw_value) > 30
                THEN 'too_long'
                WHEN column_name = 'quantity'
                 AND raw_value SIMILAR TO '[[:space:]]*[+-]?[0-9]+(\.0*)?[[:space:]]*'
                 AND TRY_CAST(raw_value AS INTEGER) IS NULL
                THEN 'out_of_range'
                WHEN column_name = 'unit_price'
                 AND raw_value SIMILAR TO '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*'
                 AND TRY_CAST(raw_value AS DECIMAL(10, 4)) IS NULL
                THEN 'out_of_range' END AS problem
    FROM {{raw_values}}
)
SELECT batch_id, column_name, raw_value, problem, count(*) AS line_count
FROM examined
WHERE problem IS NOT NULL
GROUP BY ALL
