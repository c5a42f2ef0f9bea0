-- The audit log after all batches. New ids are free, so ids are left out.
SELECT batch_id, raw.invoice_no AS invoice_no, raw.stock_code AS stock_code, raw.description AS description,
       quantity, invoice_date, unit_price, raw.customer_id AS customer_id, raw.country AS country
FROM {{checked_lines}}
WHERE reject_reasons <> ''
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM retail_audit
