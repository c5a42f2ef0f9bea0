SELECT stock_code, unit_price, count(*) AS line_count, min(invoice_date) AS first_seen, max(invoice_date) AS last_seen
FROM {{clean_rows}}
GROUP BY ALL
