WITH lines AS {{valid_lines}}
SELECT * FROM {{item_summaries}}
