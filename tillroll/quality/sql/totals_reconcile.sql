WITH summed AS (
    SELECT customer_id, stock_code, country, sum(quantity)::BIGINT AS history_sum FROM retail_atomic GROUP BY ALL
)
SELECT customer_id, stock_code, country, quantity_sum::BIGINT AS stored_sum, history_sum,
       coalesce(stored_sum, 0) - coalesce(history_sum, 0) AS difference,
       CASE WHEN history_sum IS NULL THEN 'only_totals' WHEN stored_sum IS NULL THEN 'only_history' ELSE 'differs' END AS kind
FROM retail_agg FULL JOIN summed USING (customer_id, stock_code, country)
WHERE quantity_sum IS DISTINCT FROM history_sum
