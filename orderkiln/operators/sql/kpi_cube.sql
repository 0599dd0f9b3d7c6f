SELECT grouping(brand, year, sales_channel, country)::INT AS grouping_level, brand, year, sales_channel, country,
       ${kpi_measures}
FROM silver_orders
GROUP BY CUBE (brand, year, sales_channel, country)
HAVING count(*) > 0
