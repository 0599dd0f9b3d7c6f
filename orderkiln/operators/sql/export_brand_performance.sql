SELECT * EXCLUDE (avg_units_per_order)
FROM (SELECT brand, ${kpi_measures} FROM (${cleaned_feed}) WHERE rejection_reason IS NULL GROUP BY brand)
