SELECT * FROM {{export_join}}
