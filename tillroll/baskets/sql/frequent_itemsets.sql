WITH RECURSIVE held AS {{basket_items}},
grown AS (
    SELECT basket, stock_code AS item_set, stock_code AS last_code, 1 AS set_size FROM held
    UNION ALL
    SELECT held.basket, item_set || ',' || stock_code, stock_code, set_size + 1
    FROM grown JOIN held ON held.basket = grown.basket AND stock_code > last_code
    QUALIFY count(*) OVER (PARTITION BY item_set, stock_code)
            >= (SELECT greatest(5, (3 * count(DISTINCT basket) + 999) // 1000) FROM held)
)
SELECT item_set, set_size, count(*) AS basket_count
FROM grown
WHERE set_size > 1
GROUP BY ALL
