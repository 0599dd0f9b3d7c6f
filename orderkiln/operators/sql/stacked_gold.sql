-- The five gold tables of `silver` as one, without the groups that have a null key.
SELECT 'gold_brand_performance' AS gold_table, * EXCLUDE (avg_units_per_order)
FROM (SELECT brand AS group_key, ${kpi_measures} FROM silver WHERE brand IS NOT NULL GROUP BY 1)
UNION ALL BY NAME
SELECT 'gold_monthly_sales' AS gold_table, * EXCLUDE (avg_customer_rating, avg_units_per_order)
FROM (SELECT year || ' ' || month AS group_key, ${kpi_measures} FROM silver WHERE group_key IS NOT NULL GROUP BY 1)
UNION ALL BY NAME
SELECT 'gold_channel_performance' AS gold_table, * EXCLUDE (total_units_sold, avg_customer_rating)
FROM (SELECT sales_channel AS group_key, ${kpi_measures} FROM silver WHERE sales_channel IS NOT NULL GROUP BY 1)
UNION ALL BY NAME
SELECT 'gold_country_performance' AS gold_table, group_key, total_revenue_usd, total_orders
FROM (SELECT country AS group_key, ${kpi_measures} FROM silver WHERE country IS NOT NULL GROUP BY 1)
UNION ALL BY NAME
SELECT 'gold_overall_metrics' AS gold_table, * EXCLUDE (avg_units_per_order)
FROM (SELECT '1' AS group_key, ${kpi_measures} FROM silver)
