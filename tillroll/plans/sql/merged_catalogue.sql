-- The catalogue after upserting the rows of "merges" by ascending batch_id, null first.
WITH RECURSIVE numbered AS (
    SELECT stock_code, description, (unit_price * 1000)::HUGEINT AS price, instances::BIGINT AS instances,
           row_number() OVER (PARTITION BY stock_code ORDER BY batch_id NULLS FIRST) AS step
    FROM merges
), folded AS (
    SELECT * FROM numbered WHERE step = 1
    UNION ALL
    SELECT a.stock_code,
           CASE WHEN length(b.description) > length(a.description) THEN b.description ELSE a.description END,
           sign(a.price * a.instances + b.price * b.instances)
               * ((2 * abs(a.price * a.instances + b.price * b.instances) + a.instances + b.instances)
                  // (2 * (a.instances + b.instances))),
           a.instances + b.instances,
           b.step
    FROM folded a JOIN numbered b ON b.stock_code = a.stock_code AND b.step = a.step + 1
)
SELECT stock_code, description, (price::BIGINT * 0.001)::DECIMAL(10, 3) AS unit_price, instances
FROM folded
QUALIFY step = max(step) OVER (PARTITION BY stock_code)
