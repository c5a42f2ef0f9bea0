SELECT 'retail_agg' AS table_name, count(*) AS row_count FROM retail_agg
UNION ALL SELECT 'retail_agg_temp', count(*) FROM retail_agg_temp
UNION ALL SELECT 'retail_atomic', count(*) FROM retail_atomic
UNION ALL SELECT 'retail_audit', count(*) FROM retail_audit
