SELECT batch_id, CASE WHEN reject_reasons = '' THEN 'valid' ELSE split_part(reject_reasons, ',', 1) END AS verdict,
       count(*) AS line_count
FROM {{checked_lines}}
GROUP BY ALL
