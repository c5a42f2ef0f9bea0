SELECT customer_id, stock_code, description, country, unit_price, quantity_sum
FROM {{totals_update}} JOIN {{catalogue_update}} USING (stock_code)
