SELECT stock_code, count(*) AS total_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity_sum)::BIGINT AS quantity_sum,
       stock_code IN (SELECT stock_code FROM stock_temp) AS staged
FROM retail_agg
WHERE stock_code NOT IN (SELECT stock_code FROM stock_info)
GROUP BY stock_code
