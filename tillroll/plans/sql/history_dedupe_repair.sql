WITH removed AS (
    SELECT *
    FROM retail_atomic
    QUALIFY id > min(id) OVER (
        PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country)
)
SELECT customer_id, stock_code, country, count(*) AS removed_rows, sum(quantity)::BIGINT AS removed_quantity,
       quantity_sum::BIGINT AS old_sum, old_sum - removed_quantity AS new_sum
FROM removed LEFT JOIN retail_agg USING (customer_id, stock_code, country)
GROUP BY customer_id, stock_code, country, quantity_sum
