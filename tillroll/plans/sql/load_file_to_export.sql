WITH lines AS (SELECT * REPLACE (1 AS batch_id) FROM {{valid_lines}}),
merges AS (SELECT * FROM {{item_summaries}} UNION ALL BY NAME SELECT * FROM stock_info)
SELECT customer_id, stock_code, description, country, unit_price, sum(quantity_sum)::BIGINT AS quantity_sum
FROM (SELECT * FROM retail_agg UNION ALL SELECT * FROM {{quantity_totals}}) JOIN {{merged_catalogue}} USING (stock_code)
GROUP BY ALL
