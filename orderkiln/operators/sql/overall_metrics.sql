SELECT * EXCLUDE (avg_units_per_order) FROM (SELECT 1 AS id, ${kpi_measures} FROM silver_orders)
