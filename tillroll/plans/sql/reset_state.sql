SELECT 'retail_agg' AS table_name, count(*) AS rows_before, 0 AS rows_after,
       'customer_id,stock_code,country,quantity_sum' AS column_names
FROM retail_agg
UNION ALL
SELECT 'retail_agg_temp', count(*), 0, 'customer_id,stock_code,country,quantity_sum' FROM retail_agg_temp
UNION ALL
SELECT 'retail_atomic', count(*), 0,
       'id,invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country'
FROM retail_atomic
UNION ALL
SELECT 'retail_audit', count(*), 0,
       'id,invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country'
FROM retail_audit
UNION ALL
SELECT 'stock_info', count(*), count(*), 'stock_code,description,unit_price,instances' FROM stock_info
UNION ALL
SELECT 'stock_temp', count(*), count(*), 'stock_code,description,unit_price,instances' FROM stock_temp
