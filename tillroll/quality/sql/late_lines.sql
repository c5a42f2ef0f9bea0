WITH months AS (
    SELECT batch_id, date_trunc('month', invoice_date)::DATE AS line_month, count(*) AS line_count
    FROM {{valid_lines}}
    GROUP BY ALL
), batches AS (
    SELECT batch_id, first(line_month ORDER BY line_count DESC, line_month DESC) AS batch_month,
           sum(line_count) AS batch_lines
    FROM months
    GROUP BY batch_id
)
SELECT batch_id, batch_month, date_diff('month', line_month, batch_month)::INTEGER AS months_late, line_count,
       line_count / batch_lines AS line_share
FROM months JOIN batches USING (batch_id)
