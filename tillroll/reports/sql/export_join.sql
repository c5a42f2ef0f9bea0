SELECT customer_id, stock_code, description, country, unit_price, quantity_sum::BIGINT AS quantity_sum
FROM retail_agg JOIN stock_info USING (stock_code)
