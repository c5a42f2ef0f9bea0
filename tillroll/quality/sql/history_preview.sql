(SELECT 'retail_atomic' AS table_name, * FROM retail_atomic ORDER BY id LIMIT 15)
UNION ALL
(SELECT 'retail_audit', * FROM retail_audit ORDER BY id LIMIT 15)
