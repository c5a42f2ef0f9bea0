SELECT customer_id, invoice_no, sum(quantity)::BIGINT AS quantity_sum, count(*) AS line_count,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM {{clean_rows}}
GROUP BY ALL
