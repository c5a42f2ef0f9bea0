SELECT customer_id, stock_code, country, sum(quantity)::BIGINT AS quantity_sum
FROM retail_atomic
WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
