-- Amounts are in ten-thousandths until the end.
WITH sales AS (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, stock_code, sum(quantity)::HUGEINT AS units,
           sum(quantity::HUGEINT * (unit_price * 10000)::HUGEINT) AS amount
    FROM retail_atomic
    WHERE quantity > 0 AND unit_price > 0
    GROUP BY ALL
), earlier AS (
    SELECT (invoice_month + INTERVAL 1 MONTH)::DATE AS invoice_month, stock_code, units AS old_units, amount AS old_amount
    FROM sales
), effects AS (
    SELECT invoice_month, stock_code, coalesce(old_amount, 0) AS previous_revenue, coalesce(amount, 0) AS revenue,
           coalesce(sign(units - old_units) * ((2 * old_amount * abs(units - old_units) + old_units) // (2 * old_units)), 0)
               AS volume_effect,
           coalesce(amount - old_amount - volume_effect, 0) AS price_effect,
           revenue - previous_revenue - volume_effect - price_effect AS assortment_effect
    FROM sales FULL JOIN earlier USING (invoice_month, stock_code)
    WHERE invoice_month > (SELECT min(invoice_month) FROM sales) AND invoice_month <= (SELECT max(invoice_month) FROM sales)
)
SELECT invoice_month, stock_code, (COLUMNS('revenue|effect')::DECIMAL(33, 0) * 0.0001)::DECIMAL(38, 4) FROM effects
