WITH deltas AS (
    SELECT batch_id, customer_id, stock_code, country, sum(quantity)::BIGINT AS delta
    FROM {{clean_rows}}
    GROUP BY ALL
), earlier AS (
    SELECT *, sum(delta) OVER (PARTITION BY customer_id, stock_code, country ORDER BY batch_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS loaded
    FROM deltas LEFT JOIN retail_agg USING (customer_id, stock_code, country)
)
SELECT batch_id, customer_id, stock_code, country,
       CASE WHEN quantity_sum IS NULL AND loaded IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       coalesce(quantity_sum + loaded, quantity_sum, loaded)::BIGINT AS old_sum,
       delta,
       coalesce(old_sum, 0) + delta AS new_sum
FROM earlier
