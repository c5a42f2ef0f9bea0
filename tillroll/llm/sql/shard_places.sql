WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
summed AS (SELECT *, sum(size) OVER (ORDER BY doc_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS through FROM sized),
sharded AS (SELECT *, ((2 * through - size) * 24 // (2 * sum(size) OVER ()))::INTEGER AS shard FROM summed)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY through) - 1 AS slot FROM sharded
