WITH medians AS (
    SELECT stock_code, quantile_disc(unit_price, 0.5) AS median_price
    FROM retail_atomic
    GROUP BY stock_code
    HAVING count(*) >= 3 AND median_price > 0
)
SELECT id, stock_code, unit_price, median_price, CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM retail_atomic JOIN medians USING (stock_code)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
