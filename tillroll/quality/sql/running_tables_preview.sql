(SELECT 'retail_agg' AS table_name, * FROM retail_agg ORDER BY customer_id, stock_code, country LIMIT 10)
UNION ALL BY NAME
(SELECT 'retail_agg_temp' AS table_name, * FROM retail_agg_temp ORDER BY customer_id, stock_code, country NULLS FIRST LIMIT 10)
UNION ALL BY NAME
(SELECT 'stock_info' AS table_name, * FROM stock_info ORDER BY stock_code LIMIT 10)
UNION ALL BY NAME
(SELECT 'stock_temp' AS table_name, * FROM stock_temp ORDER BY stock_code LIMIT 10)
