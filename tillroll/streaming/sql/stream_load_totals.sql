SELECT * FROM {{totals_update}}
