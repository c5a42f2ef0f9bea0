WITH customers AS (
    SELECT customer_id, sum(quantity_sum * unit_price) AS total_value
    FROM {{export_join}}
    GROUP BY ALL
    HAVING total_value > 0
), ranked AS (
    SELECT *, row_number() OVER best AS value_rank, sum(total_value) OVER best AS so_far, sum(total_value) OVER () AS overall
    FROM customers
    WINDOW best AS (ORDER BY total_value DESC, customer_id)
)
SELECT customer_id, total_value, value_rank, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - total_value) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - total_value) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
