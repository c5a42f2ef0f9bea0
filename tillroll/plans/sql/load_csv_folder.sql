WITH invoice_lines AS (SELECT 1 AS batch_id, * EXCLUDE (file_id, malformed) FROM {{csv_scan}})
SELECT customer_id, stock_code, country, count(*) AS line_count, sum(quantity)::BIGINT AS quantity_sum
FROM {{clean_rows}}
GROUP BY ALL
