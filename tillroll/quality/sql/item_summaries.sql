-- Each item of each batch in "lines". The mean is rounded in whole numbers, since division gives doubles.
WITH sums AS (
    SELECT batch_id, stock_code, max(description) AS description,
           (sum(DISTINCT unit_price) * 10000)::HUGEINT AS total, count(DISTINCT unit_price) AS instances
    FROM lines
    GROUP BY ALL
)
SELECT batch_id, stock_code, description,
       ((sign(total) * ((abs(total) + 5 * instances) // (10 * instances)))::BIGINT * 0.001)::DECIMAL(10, 3) AS unit_price,
       instances
FROM sums
