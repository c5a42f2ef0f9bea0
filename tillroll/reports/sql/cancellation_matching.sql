SELECT c.id AS cancellation_id, p.id AS purchase_id,
       (epoch_us(c.invoice_date) - epoch_us(p.invoice_date)) // 60000000 AS minutes_since,
       -(c.quantity::BIGINT) > p.quantity AS exceeds_purchase
FROM retail_audit c
LEFT JOIN (SELECT * FROM retail_atomic WHERE quantity > 0) p
       ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code AND p.invoice_date <= c.invoice_date
WHERE c.invoice_no LIKE 'C%' AND c.quantity < 0
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY p.invoice_date DESC, p.id DESC) = 1
