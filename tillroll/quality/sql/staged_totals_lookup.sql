SELECT staged.customer_id, staged.stock_code, staged.country,
       staged.quantity_sum AS staged_quantity_sum,
       running.quantity_sum::BIGINT AS stored_quantity_sum,
       running.quantity_sum IS NOT NULL AS known
FROM retail_agg_temp staged LEFT JOIN retail_agg running USING (customer_id, stock_code, country)
