SELECT * EXCLUDE (batch_id),
       count(*) AS copies,
       count(DISTINCT batch_id) AS batch_count,
       min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id
FROM {{valid_lines}}
GROUP BY ALL
HAVING copies > 1
