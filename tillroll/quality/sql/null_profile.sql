SELECT batch_id,
       count(*) AS line_count,
       count(*) - count(nullif(invoice_no, '')) AS missing_invoice_no,
       count(*) - count(nullif(stock_code, '')) AS missing_stock_code,
       count(*) - count(nullif(description, '')) AS missing_description,
       count(*) - count(nullif(quantity, '')) AS missing_quantity,
       count(*) - count(nullif(invoice_date, '')) AS missing_invoice_date,
       count(*) - count(nullif(unit_price, '')) AS missing_unit_price,
       count(*) - count(nullif(customer_id, '')) AS missing_customer_id,
       count(*) - count(nullif(country, '')) AS missing_country
FROM invoice_lines
GROUP BY batch_id
