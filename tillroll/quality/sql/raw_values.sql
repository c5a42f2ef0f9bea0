-- One row per line and field.
SELECT batch_id, column_name, raw_value
FROM invoice_lines UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (
        invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country))
