SELECT country, count(DISTINCT customer_id) AS customer_count, count(DISTINCT stock_code) AS item_count,
       sum(quantity_sum)::BIGINT AS quantity_sum, sum(quantity_sum * unit_price) AS total_value,
       total_value / nullif(sum(total_value) OVER (), 0) AS value_share
FROM {{export_join}}
GROUP BY country
