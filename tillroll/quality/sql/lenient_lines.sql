-- The lines that pass the lenient rules, with the reasons for which the strict ones would reject them.
WITH patterns AS (SELECT *, '^[[:space:]]*([+-]?[0-9]+)(\.[0-9]*)?[[:space:]]*$' AS whole FROM {{checked_lines}}),
cut AS (
    SELECT batch_id, description, invoice_date, unit_price, country, reject_reasons,
           TRY_CAST(regexp_extract(raw.invoice_no, whole, 1) AS INTEGER)::VARCHAR AS invoice_no,
           TRY_CAST(regexp_extract(raw.stock_code, whole, 1) AS INTEGER)::VARCHAR AS stock_code,
           TRY_CAST(regexp_extract(raw.customer_id, whole, 1) AS INTEGER)::VARCHAR AS customer_id,
           TRY_CAST(regexp_extract(raw.quantity, whole, 1) AS INTEGER) AS quantity
    FROM patterns
)
SELECT *
FROM cut
WHERE length(invoice_no) = 6 AND length(stock_code) = 5 AND length(customer_id) = 5
  AND quantity IS NOT NULL AND description IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL
