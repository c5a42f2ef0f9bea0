SELECT ['country_month', 'country', 'month', 'all'][grouping(country, invoice_month) + 1] AS grain,
       country, invoice_month, count(*) AS line_count,
       count(DISTINCT (invoice_no, customer_id, invoice_date)) AS invoice_count,
       count(DISTINCT customer_id) AS customer_count, sum(amount) AS revenue
FROM {{valued_history}}
GROUP BY CUBE (country, invoice_month)
HAVING line_count > 0
