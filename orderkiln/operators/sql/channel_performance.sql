SELECT sales_channel AS salesChannel, total_revenue_usd, total_orders, avg_units_per_order
FROM (SELECT sales_channel, ${kpi_measures} FROM silver_orders GROUP BY sales_channel)
