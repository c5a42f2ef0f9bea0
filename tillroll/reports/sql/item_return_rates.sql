WITH sales AS (SELECT stock_code, sum(quantity)::BIGINT AS sold FROM retail_atomic WHERE quantity > 0 GROUP BY ALL),
cancelled AS (
    SELECT stock_code, -sum(quantity)::BIGINT AS returned
    FROM retail_audit
    WHERE invoice_no LIKE 'C%' AND quantity < 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY ALL
)
SELECT stock_code, coalesce(sold, 0) AS sold_quantity, coalesce(returned, 0) AS returned_quantity,
       sold_quantity - returned_quantity AS net_quantity, returned_quantity / sold AS return_rate
FROM sales FULL JOIN cancelled USING (stock_code)
