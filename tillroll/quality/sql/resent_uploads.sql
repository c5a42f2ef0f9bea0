SELECT file_id, file_name, first(file_id) OVER same_content AS first_file_id,
       date_sub('minute', first(received_at) OVER same_content, received_at) AS minutes_later
FROM invoice_files
WHERE content <> ''
WINDOW same_content AS (PARTITION BY content ORDER BY received_at, file_id)
QUALIFY file_id <> first_file_id
