-- The groups of each gold table of `silver`, and those with a null key.
WITH memberships (gold_table, group_key, lacks_key) AS (
    SELECT 'gold_brand_performance', [brand], brand IS NULL FROM silver
    UNION ALL SELECT 'gold_monthly_sales', [year::VARCHAR, month], year IS NULL OR month IS NULL FROM silver
    UNION ALL SELECT 'gold_channel_performance', [sales_channel], sales_channel IS NULL FROM silver
    UNION ALL SELECT 'gold_country_performance', [country], country IS NULL FROM silver
),
names AS (
    SELECT unnest(['gold_brand_performance', 'gold_monthly_sales', 'gold_channel_performance',
                   'gold_country_performance']) AS gold_table
)
SELECT gold_table, count(DISTINCT group_key) AS candidate_rows,
       count(DISTINCT group_key) FILTER (lacks_key) AS null_key_rows, count(*) FILTER (lacks_key) AS null_key_orders
FROM names LEFT JOIN memberships USING (gold_table)
GROUP BY gold_table
UNION ALL
SELECT 'gold_overall_metrics', 1, 0, 0
