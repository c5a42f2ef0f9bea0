WITH variants AS (
    SELECT stock_code, upper(trim(regexp_replace(description, ' +', ' ', 'g'), ' ')) AS text, count(*) AS uses
    FROM retail_atomic
    GROUP BY ALL
), items AS (
    SELECT stock_code, count(*) AS variant_count, first(text ORDER BY uses DESC, text) AS usual_description,
           max(uses) / sum(uses) AS usual_share
    FROM variants
    GROUP BY stock_code
    HAVING variant_count > 1
)
SELECT items.*, upper(trim(regexp_replace(description, ' +', ' ', 'g'), ' ')) = usual_description AS catalogue_agrees
FROM items LEFT JOIN stock_info USING (stock_code)
