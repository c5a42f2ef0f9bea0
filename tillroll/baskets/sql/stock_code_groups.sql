WITH RECURSIVE named AS (
    SELECT DISTINCT stock_code, upper(trim(regexp_replace(description, ' +', ' ', 'g'), ' ')) AS text FROM retail_atomic
), reached AS (
    SELECT stock_code, stock_code AS other FROM named
    UNION
    SELECT reached.stock_code, b.stock_code
    FROM reached JOIN named a ON a.stock_code = reached.other JOIN named b ON b.text = a.text AND b.text <> ''
)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size
FROM reached
GROUP BY stock_code
