SELECT batch_id, reject_reasons, count(*) AS line_count, sum(quantity)::BIGINT AS quantity_sum
FROM {{lenient_lines}}
WHERE reject_reasons <> ''
GROUP BY ALL
