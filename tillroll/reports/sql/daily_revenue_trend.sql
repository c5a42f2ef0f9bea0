WITH sold AS (SELECT country, sale_day, sum(amount) AS revenue FROM {{valued_history}} GROUP BY ALL),
calendar AS (
    SELECT country, unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day
    FROM sold
    GROUP BY country
), filled AS (
    SELECT calendar.*, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN sold ON sold.country IS NOT DISTINCT FROM calendar.country AND sold.sale_day = calendar.sale_day
)
SELECT *,
       sum(revenue) OVER (PARTITION BY country ORDER BY sale_day RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY country ORDER BY sale_day) AS revenue_to_date
FROM filled
