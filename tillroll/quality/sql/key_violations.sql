SELECT 'retail_agg_temp' AS table_name, customer_id, stock_code, country, count(*) AS row_count,
       customer_id IS NULL OR stock_code IS NULL OR country IS NULL AS null_key
FROM retail_agg_temp
GROUP BY customer_id, stock_code, country
HAVING row_count > 1 OR null_key
UNION ALL
SELECT 'stock_temp', NULL, stock_code, NULL, count(*), stock_code IS NULL
FROM stock_temp
GROUP BY stock_code
HAVING count(*) > 1 OR stock_code IS NULL
