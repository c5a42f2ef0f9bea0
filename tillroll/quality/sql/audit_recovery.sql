WITH repaired AS (
    SELECT line.batch_id, line.invoice_no, line.stock_code,
           coalesce(line.description, nullif(item.description, '')) AS description,
           line.quantity,
           coalesce(line.invoice_date, CASE
               WHEN raw.invoice_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d'
               THEN try_strptime(raw.invoice_date, '%Y-%m-%d %H:%M')
               WHEN raw.invoice_date SIMILAR TO '\d\d/\d\d/\d{4} \d\d:\d\d'
               THEN try_strptime(raw.invoice_date, '%d/%m/%Y %H:%M')
               WHEN raw.invoice_date SIMILAR TO '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d'
               THEN try_strptime(raw.invoice_date, '%d-%m-%Y %H:%M:%S')
               WHEN raw.invoice_date SIMILAR TO '\d\d?-\d\d?-\d{4} \d\d?:\d\d'
               THEN try_strptime(raw.invoice_date, '%d-%m-%Y %H:%M') END) AS invoice_date,
           line.unit_price, line.customer_id, line.country,
           line.invoice_date IS NULL AS date_repaired,
           line.description IS NULL AS description_repaired
    FROM {{checked_lines}} line LEFT JOIN stock_info item USING (stock_code)
    WHERE reject_reasons <> ''
)
SELECT * FROM repaired WHERE COLUMNS(*) IS NOT NULL
