WITH batches AS (
    SELECT batch_id, stock_code, max(description) AS greatest_text,
           (sum(DISTINCT unit_price) * 10000)::HUGEINT AS total, count(DISTINCT unit_price) AS prices
    FROM {{valid_lines}}
    GROUP BY ALL
)
SELECT stock_code,
       first(greatest_text ORDER BY length(greatest_text) DESC, batch_id) AS description,
       ((sign(sum(total)) * ((abs(sum(total)) + 5 * sum(prices)) // (10 * sum(prices))))::BIGINT * 0.001)::DECIMAL(10, 3)
           AS unit_price,
       sum(prices)::BIGINT AS instances
FROM batches
GROUP BY stock_code
