WITH rejected AS (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
           CASE WHEN invoice_no LIKE 'C%' THEN 'cancellation'
                WHEN customer_id IS NULL THEN 'no_customer'
                WHEN stock_code IS NULL OR stock_code NOT SIMILAR TO '[0-9]{5}' THEN 'stock_code'
                ELSE 'other' END AS cause,
           count(*) AS line_count,
           coalesce(sum(quantity * unit_price::DECIMAL(28, 4)), 0) AS rejected_value
    FROM retail_audit
    GROUP BY ALL
), accepted AS (SELECT invoice_month, sum(amount) AS total FROM {{valued_history}} GROUP BY ALL)
SELECT rejected.*, coalesce(total, 0) AS accepted_value, rejected_value / nullif(total, 0) AS rejected_ratio
FROM rejected LEFT JOIN accepted USING (invoice_month)
