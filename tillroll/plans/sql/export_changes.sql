WITH earlier AS {{export_join}},
differing AS (
    SELECT customer_id, stock_code, description, country, unit_price, quantity_sum
    FROM {{upsert_agg}} totals JOIN {{upsert_stock}} items USING (stock_code)
    EXCEPT
    SELECT * FROM earlier
)
SELECT differing.*, CASE WHEN earlier.quantity_sum IS NULL THEN 'added' ELSE 'changed' END AS change_kind
FROM differing LEFT JOIN earlier USING (customer_id, stock_code, country)
