WITH models AS (
    SELECT country, year, brand, model_name, coalesce(sum(revenue_usd), 0)::DECIMAL(20, 4) AS total_revenue_usd,
           coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold, count(*) AS total_orders
    FROM silver_orders
    WHERE COLUMNS(['country', 'year', 'brand', 'model_name']) IS NOT NULL
    GROUP BY ALL
)
SELECT country, year,
       row_number() OVER (PARTITION BY country, year ORDER BY total_revenue_usd DESC, brand, model_name)::INT
           AS model_rank,
       * EXCLUDE (country, year)
FROM models
QUALIFY model_rank <= 10
