WITH gaps AS (
    SELECT *, invoice_date > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) + INTERVAL 30 MINUTES
                  AS opens
    FROM {{valued_history}}
), numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS visit FROM gaps)
SELECT customer_id, min(invoice_date) AS first_at, max(invoice_date) AS last_at, count(*) AS line_count,
       sum(amount) AS revenue
FROM numbered
GROUP BY customer_id, visit
