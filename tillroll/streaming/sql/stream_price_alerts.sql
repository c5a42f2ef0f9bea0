SELECT batch_id, invoice_no, customer_id, stock_code, invoice_date, line.unit_price, item.unit_price AS catalogue_price,
       CASE WHEN item.unit_price IS NULL THEN 'unknown_item'
            WHEN line.unit_price > 2 * item.unit_price THEN 'high'
            WHEN 2 * line.unit_price < item.unit_price THEN 'low' END AS alert
FROM {{valid_lines}} line LEFT JOIN stock_info item USING (stock_code)
WHERE alert IS NOT NULL
