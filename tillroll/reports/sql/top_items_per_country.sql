SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY sum(quantity_sum * unit_price) DESC, stock_code)::INTEGER AS item_rank,
       stock_code, description, count(DISTINCT customer_id) AS customer_count,
       sum(quantity_sum)::BIGINT AS quantity_sum, sum(quantity_sum * unit_price) AS total_value
FROM {{export_join}}
GROUP BY country, stock_code, description
QUALIFY item_rank <= 10
