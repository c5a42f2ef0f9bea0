WITH spellings AS (
    SELECT country, count(*) AS total_count, sum(quantity_sum)::BIGINT AS quantity_sum
    FROM retail_agg
    GROUP BY country
)
SELECT country,
       first(country) OVER (PARTITION BY upper(trim(regexp_replace(country, ' +', ' ', 'g'), ' '))
                            ORDER BY total_count DESC, country) AS usual_spelling,
       total_count, quantity_sum
FROM spellings
QUALIFY country <> usual_spelling
