SELECT customer_id, stock_code, country,
       coalesce(running.quantity_sum, 0) + coalesce(staged.quantity_sum, 0) AS quantity_sum,
       CASE WHEN running.quantity_sum IS NULL THEN 'inserted'
            WHEN staged.quantity_sum IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM retail_agg running
FULL JOIN (SELECT DISTINCT * FROM retail_agg_temp WHERE country IS NOT NULL) staged USING (customer_id, stock_code, country)
