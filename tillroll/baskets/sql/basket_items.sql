-- One row per basket and item. A basket is named by the lowest id of its rows.
SELECT DISTINCT min(id) OVER (PARTITION BY invoice_no, customer_id, invoice_date) AS basket, customer_id, stock_code
FROM retail_atomic
WHERE quantity > 0
