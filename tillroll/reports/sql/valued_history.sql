-- The history with each row's day, month and exact value.
SELECT *, invoice_date::DATE AS sale_day, date_trunc('month', invoice_date)::DATE AS invoice_month,
       quantity * unit_price::DECIMAL(28, 4) AS amount
FROM retail_atomic
