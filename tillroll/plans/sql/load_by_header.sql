WITH files AS (
    SELECT file_id,
           string_split(replace(regexp_replace(content, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM invoice_files
), split AS (
    SELECT file_id, line_no,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM (SELECT file_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM files)
), headers AS (
    SELECT file_id, [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN fields] AS names,
           ['invoiceno', 'stockcode', 'description', 'quantity', 'invoicedate', 'unitprice', 'customerid', 'country'] AS titles
    FROM split
    WHERE line_no = 0
), records AS (
    SELECT [fields[list_position(names, title)] FOR title IN titles] AS fields
    FROM split JOIN headers USING (file_id)
    WHERE line_no > 0 AND len(fields) = len(names)
      AND list_sort([name FOR name IN names IF list_contains(titles, name)]) = list_sort(titles)
), invoice_lines AS (
    SELECT 1 AS batch_id, fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description,
           fields[4] AS quantity, fields[5] AS invoice_date, fields[6] AS unit_price, fields[7] AS customer_id,
           fields[8] AS country
    FROM records
), stock_info AS (SELECT * FROM stock_info LIMIT 0), retail_agg AS (SELECT * FROM retail_agg LIMIT 0)
SELECT * FROM {{load_batches_in_order}}
