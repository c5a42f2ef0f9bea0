SELECT customer_id, stock_code, country, sum(quantity)::BIGINT AS quantity_sum
FROM (SELECT DISTINCT * EXCLUDE (batch_id) FROM {{valid_lines}})
GROUP BY ALL
