WITH days AS (
    SELECT stock_code, sale_day, unit_price
    FROM {{valued_history}}
    GROUP BY stock_code, sale_day, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, sale_day ORDER BY count(*) DESC, unit_price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY sale_day)
              - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY sale_day) AS run
    FROM days
)
SELECT stock_code, min(sale_day) AS valid_from,
       lead(min(sale_day)) OVER (PARTITION BY stock_code ORDER BY min(sale_day)) AS valid_to,
       unit_price, count(*) AS selling_days
FROM runs
GROUP BY stock_code, unit_price, run
