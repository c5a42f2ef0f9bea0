SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, stock_code, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity_sum, sum(quantity * unit_price::DECIMAL(28, 4)) AS revenue,
       max(batch_id) AS last_batch_id
FROM {{clean_rows}}
GROUP BY ALL
