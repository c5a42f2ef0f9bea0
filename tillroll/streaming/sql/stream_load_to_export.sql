SELECT * FROM {{load_batches_in_order}}
