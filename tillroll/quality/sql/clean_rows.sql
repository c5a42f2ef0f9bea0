SELECT DISTINCT * FROM {{valid_lines}}
