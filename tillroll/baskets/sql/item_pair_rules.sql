WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS holders, count(DISTINCT basket) OVER () AS baskets
    FROM {{basket_items}}
)
SELECT a.stock_code, b.stock_code AS other_code, count(*) AS basket_count, count(*) / a.baskets AS support,
       count(*) / a.holders AS confidence, confidence / (b.holders / a.baskets) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.stock_code <> b.stock_code
GROUP BY a.stock_code, b.stock_code, a.holders, b.holders, a.baskets
HAVING count(*) >= 5 AND count(*) * 2000 >= a.baskets
