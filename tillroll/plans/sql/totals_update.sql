SELECT customer_id, stock_code, country, sum(quantity_sum)::BIGINT AS quantity_sum
FROM (SELECT * FROM retail_agg UNION ALL SELECT customer_id, stock_code, country, quantity FROM {{clean_rows}})
GROUP BY ALL
