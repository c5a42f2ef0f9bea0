SELECT stock_code, count(*) AS line_count, count(DISTINCT unit_price) AS price_count,
       regr_slope(ln(quantity), ln(unit_price)) AS elasticity, avg(unit_price) AS mean_price
FROM retail_atomic
WHERE quantity > 0 AND unit_price > 0
GROUP BY stock_code
HAVING line_count >= 10 AND price_count >= 3
