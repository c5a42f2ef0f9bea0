WITH purchases AS (
    SELECT *, min(invoice_month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, invoice_month) AS months_since
    FROM {{valued_history}}
    WHERE quantity > 0 AND unit_price > 0
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(invoice_month) FROM purchases))))
               AS months_since
    FROM purchases
    GROUP BY cohort_month
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, coalesce(sum(amount), 0) AS revenue
FROM grid LEFT JOIN purchases USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
