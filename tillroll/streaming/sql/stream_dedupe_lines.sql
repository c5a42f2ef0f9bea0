SELECT DISTINCT * EXCLUDE (batch_id) FROM {{valid_lines}}
