-- Every qualifying pair by brute force. The search by signatures may miss a few of them.
WITH held AS (SELECT *, count(*) OVER (PARTITION BY basket) AS items FROM {{basket_items}} QUALIFY items >= 10)
SELECT a.basket AS first_id, b.basket AS second_id, count(*) AS shared_items,
       count(*) / (a.items + b.items - count(*)) AS similarity, a.customer_id = b.customer_id AS same_customer
FROM held a JOIN held b ON a.stock_code = b.stock_code AND a.basket < b.basket
GROUP BY a.basket, b.basket, a.items, b.items, a.customer_id, b.customer_id
HAVING 5 * count(*) >= 4 * (a.items + b.items - count(*))
