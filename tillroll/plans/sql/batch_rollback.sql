WITH lines AS (
    SELECT *
    FROM {{clean_rows}}
    WHERE batch_id NOT IN (SELECT DISTINCT batch_id FROM invoice_lines ORDER BY batch_id LIMIT 1 OFFSET 1)
), merges AS {{item_summaries}}
SELECT *
FROM {{merged_catalogue}}
JOIN (SELECT stock_code, sum(quantity)::BIGINT AS total_quantity FROM lines GROUP BY ALL) USING (stock_code)
