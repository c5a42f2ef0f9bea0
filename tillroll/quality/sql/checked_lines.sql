-- Every line under the strict rules: the raw line, each field typed or null, and the failing fields.
WITH patterns AS (
    SELECT line AS raw,
           TRY_CAST(regexp_extract(COLUMNS(['invoice_no', 'stock_code', 'customer_id', 'quantity']),
                                   '^[[:space:]]*([+-]?[0-9]+)(\.0*)?[[:space:]]*$', 1) AS INTEGER)
    FROM invoice_lines line
), typed AS (
    SELECT raw, raw.batch_id AS batch_id,
           CASE WHEN length(invoice_no::VARCHAR) = 6 THEN invoice_no::VARCHAR END AS invoice_no,
           CASE WHEN length(stock_code::VARCHAR) = 5 THEN stock_code::VARCHAR END AS stock_code,
           nullif(raw.description, '') AS description,
           quantity,
           CASE WHEN strftime(try_strptime(raw.invoice_date, '%d-%m-%Y %H:%M'), '%d-%m-%Y %H:%M') = raw.invoice_date
                THEN try_strptime(raw.invoice_date, '%d-%m-%Y %H:%M') END AS invoice_date,
           TRY_CAST(regexp_extract(raw.unit_price,
                                   '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
                    AS DECIMAL(10, 4)) AS unit_price,
           CASE WHEN length(customer_id::VARCHAR) = 5 THEN customer_id::VARCHAR END AS customer_id,
           nullif(raw.country, '') AS country
    FROM patterns
)
SELECT *,
       concat_ws(',',
                 CASE WHEN invoice_no IS NULL THEN 'invoice_no' END,
                 CASE WHEN stock_code IS NULL THEN 'stock_code' END,
                 CASE WHEN description IS NULL THEN 'description' END,
                 CASE WHEN quantity IS NULL THEN 'quantity' END,
                 CASE WHEN invoice_date IS NULL THEN 'invoice_date' END,
                 CASE WHEN unit_price IS NULL THEN 'unit_price' END,
                 CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                 CASE WHEN country IS NULL THEN 'country' END) AS reject_reasons
FROM typed
