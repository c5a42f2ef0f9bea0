WITH trimmed AS (
    SELECT batch_id, column_name, regexp_replace(nullif(raw_value, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS text
    FROM {{raw_values}}
), types AS (
    SELECT batch_id, column_name,
           CASE WHEN bool_and(text SIMILAR TO '[+-]?[0-9]+') AND count(TRY_CAST(text AS INTEGER)) = count(text) THEN 'int'
                WHEN bool_and(text SIMILAR TO '[+-]?[0-9]+') AND count(TRY_CAST(text AS BIGINT)) = count(text) THEN 'bigint'
                WHEN bool_and(text SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM trimmed
    GROUP BY batch_id, column_name
)
SELECT *, coalesce(inferred_type <> lag(inferred_type) OVER (PARTITION BY column_name ORDER BY batch_id), false) AS changed
FROM types
