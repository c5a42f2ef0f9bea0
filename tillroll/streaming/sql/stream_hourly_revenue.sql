SELECT country, date_trunc('hour', invoice_date) AS hour_start, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity_sum, sum(amount) AS revenue
FROM {{valued_history}}
GROUP BY ALL
