WITH verdicts AS (
    SELECT batch_id, reject_reasons,
           unnest(['invoice_no', 'stock_code', 'description', 'quantity',
                   'invoice_date', 'unit_price', 'customer_id', 'country']) AS column_name
    FROM {{checked_lines}}
)
SELECT batch_id, column_name,
       count(*) AS line_count,
       count(*) FILTER (reject_reasons <> '') AS rejected_lines,
       count(*) FILTER (list_contains(string_split(reject_reasons, ','), column_name)) AS failed_lines,
       count(*) FILTER (reject_reasons = column_name) AS only_failed_lines,
       failed_lines / line_count AS failed_share
FROM verdicts
GROUP BY batch_id, column_name
