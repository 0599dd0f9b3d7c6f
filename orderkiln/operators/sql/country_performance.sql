SELECT country, total_revenue_usd, total_orders
FROM (SELECT country, ${kpi_measures} FROM silver_orders GROUP BY country)
ORDER BY total_revenue_usd DESC NULLS LAST, country NULLS FIRST
