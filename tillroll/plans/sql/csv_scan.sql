WITH records AS (
    SELECT file_id, unnest(string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10))[2:]) AS record
    FROM invoice_files
), split AS (
    SELECT file_id,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS found
    FROM records
    WHERE record <> ''
), shaped AS (SELECT file_id, CASE WHEN len(found) = 8 THEN found END AS fields FROM split)
SELECT file_id, fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description, fields[4] AS quantity,
       fields[5] AS invoice_date, fields[6] AS unit_price, fields[7] AS customer_id, fields[8] AS country,
       fields IS NULL AS malformed
FROM shaped
