SELECT id AS cancellation_id, customer_id, stock_code, invoice_date,
       EXISTS (SELECT 1
               FROM retail_atomic p
               WHERE p.quantity > 0 AND p.customer_id = c.customer_id AND p.stock_code = c.stock_code
                 AND p.invoice_date BETWEEN c.invoice_date - INTERVAL 720 HOURS AND c.invoice_date) AS covered
FROM retail_audit c
WHERE invoice_no LIKE 'C%' AND quantity < 0
  AND customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
