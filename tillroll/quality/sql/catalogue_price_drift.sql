WITH merges AS {{stock_snapshot}},
charged AS (
    SELECT stock_code, (sum(unit_price) * 10000)::HUGEINT AS total, count(*) AS line_count
    FROM {{clean_rows}}
    GROUP BY ALL
)
SELECT stock_code,
       unit_price AS running_price,
       ((sign(total) * ((abs(total) + 5 * line_count) // (10 * line_count)))::BIGINT * 0.001)::DECIMAL(10, 3)
           AS line_mean_price,
       (running_price - line_mean_price)::DECIMAL(11, 3) AS drift,
       line_count
FROM {{merged_catalogue}} JOIN charged USING (stock_code)
