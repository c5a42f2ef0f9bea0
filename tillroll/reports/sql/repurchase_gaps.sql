WITH gaps AS (
    SELECT *, (sale_day - lag(sale_day) OVER (PARTITION BY customer_id, stock_code ORDER BY sale_day))::INTEGER AS gap
    FROM (SELECT DISTINCT customer_id, stock_code, sale_day FROM {{valued_history}} WHERE quantity > 0)
)
SELECT customer_id, stock_code, count(*) AS purchase_days, max(sale_day) AS last_day,
       quantile_disc(gap, 0.5) AS median_gap_days, max(gap) AS longest_gap_days,
       max(sale_day) + median_gap_days AS next_due
FROM gaps
GROUP BY customer_id, stock_code
HAVING purchase_days > 1
