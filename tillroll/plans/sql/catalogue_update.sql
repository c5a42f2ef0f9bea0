WITH merges AS (SELECT * FROM {{stock_snapshot}} UNION ALL BY NAME SELECT * FROM stock_info)
SELECT * FROM {{merged_catalogue}}
