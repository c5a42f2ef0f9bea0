WITH lines AS (SELECT * REPLACE (1 AS batch_id) FROM {{lenient_lines}})
SELECT customer_id, stock_code, item.description, country, item.unit_price, sum(quantity)::BIGINT AS quantity_sum
FROM lines JOIN {{item_summaries}} item USING (stock_code)
GROUP BY ALL
