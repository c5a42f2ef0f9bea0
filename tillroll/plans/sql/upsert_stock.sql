WITH priced AS (
    SELECT DISTINCT 1 AS batch_id, * REPLACE (TRY_CAST(unit_price::VARCHAR AS DECIMAL(10, 3)) AS unit_price)
    FROM stock_temp
), staged AS (SELECT * FROM priced WHERE unit_price IS NOT NULL),
merges AS (SELECT * FROM staged UNION ALL BY NAME SELECT * FROM stock_info)
SELECT *,
       CASE WHEN stock_code NOT IN (SELECT stock_code FROM stock_info) THEN 'inserted'
            WHEN stock_code NOT IN (SELECT stock_code FROM staged) THEN 'kept'
            ELSE 'updated' END AS action
FROM {{merged_catalogue}}
