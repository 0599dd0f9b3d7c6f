WITH shares AS (
    SELECT country, year, brand, coalesce(sum(revenue_usd), 0)::DECIMAL(20, 4) AS total_revenue_usd,
           CASE WHEN sum(total_revenue_usd) OVER market > 0
                THEN total_revenue_usd / sum(total_revenue_usd) OVER market END AS revenue_share,
           rank() OVER (market ORDER BY total_revenue_usd DESC)::INT AS revenue_rank
    FROM silver_orders
    WHERE country IS NOT NULL AND year IS NOT NULL AND brand IS NOT NULL
    GROUP BY country, year, brand
    WINDOW market AS (PARTITION BY country, year)
)
SELECT now.*, past.revenue_share AS previous_share
FROM shares AS now
LEFT JOIN shares AS past ON past.country = now.country AND past.brand = now.brand AND past.year = now.year - 1
