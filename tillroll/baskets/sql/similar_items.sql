WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS buyers
    FROM (SELECT DISTINCT customer_id, stock_code FROM retail_atomic WHERE quantity > 0)
    QUALIFY buyers >= 3
)
SELECT a.stock_code,
       row_number() OVER (PARTITION BY a.stock_code ORDER BY count(*) * count(*) / b.buyers DESC, b.stock_code)::INTEGER
           AS similarity_rank,
       b.stock_code AS other_code, count(*) AS shared_buyers, count(*) / sqrt(a.buyers * b.buyers) AS similarity
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.stock_code <> b.stock_code
GROUP BY a.stock_code, b.stock_code, a.buyers, b.buyers
HAVING count(*) >= 2
QUALIFY similarity_rank <= 5
