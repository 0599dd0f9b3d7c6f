SELECT * EXCLUDE (avg_units_per_order) FROM (SELECT brand, ${kpi_measures} FROM silver_orders GROUP BY brand)
