SELECT customer_id,
       ((SELECT max(invoice_date)::DATE FROM retail_atomic) - max(sale_day))::INTEGER AS recency_days,
       count(DISTINCT (invoice_no, invoice_date)) AS invoice_count,
       sum(amount) AS revenue
FROM {{valued_history}}
WHERE quantity > 0 AND unit_price > 0
GROUP BY customer_id
