SELECT year, month, total_revenue_usd, total_units_sold, total_orders
FROM (SELECT year, month, ${kpi_measures} FROM silver_orders GROUP BY year, month)
ORDER BY year NULLS FIRST, month NULLS FIRST
