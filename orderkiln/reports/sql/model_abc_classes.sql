WITH models AS (
    SELECT brand, model_name, sum(revenue_usd)::DECIMAL(20, 4) AS revenue, row_number() OVER falling AS model_rank,
           sum(revenue) OVER falling AS so_far, sum(revenue) OVER () AS total
    FROM silver_orders
    WHERE brand IS NOT NULL AND model_name IS NOT NULL
    GROUP BY brand, model_name
    HAVING revenue > 0
    WINDOW falling AS (ORDER BY revenue DESC, brand, model_name)
)
SELECT brand, model_name, revenue AS total_revenue_usd, model_rank, so_far / total AS cumulative_share,
       CASE WHEN so_far - revenue < 0.8 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM models
