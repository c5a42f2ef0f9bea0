-- The history after all batches. New ids are free, so ids are left out.
SELECT * FROM {{clean_rows}}
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM retail_atomic
