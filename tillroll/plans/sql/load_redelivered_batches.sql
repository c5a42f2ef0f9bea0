WITH clean AS {{clean_rows}},
rejected AS {{audit_rows}},
arrivals AS (
    SELECT delivery_id, batch_id,
           row_number() OVER (ORDER BY received_at, delivery_id) AS turn,
           row_number() OVER (PARTITION BY batch_id ORDER BY received_at, delivery_id) = 1 AS applied
    FROM batch_deliveries
), loaded AS (SELECT clean.*, turn FROM clean JOIN arrivals USING (batch_id) WHERE applied)
SELECT delivery_id, batch_id,
       CASE WHEN applied THEN 'applied' ELSE 'skipped' END AS status,
       (SELECT count(*) FROM loaded WHERE loaded.turn = a.turn) AS history_rows,
       (SELECT count(*) FROM rejected WHERE rejected.batch_id = a.batch_id AND a.applied) AS audit_rows,
       (SELECT count(DISTINCT (customer_id, stock_code, country)) FROM loaded WHERE loaded.turn <= a.turn) AS keys_after,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM loaded WHERE loaded.turn <= a.turn) AS quantity_after
FROM arrivals a
