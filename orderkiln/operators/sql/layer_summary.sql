-- The gold tables with the other layers' rows, from `bronze`, `letters` and `silver`.
SELECT gold_table AS table_name, * EXCLUDE (gold_table) FROM (${stacked_gold})
UNION ALL BY NAME
SELECT 'bronze' AS table_name, 'all' AS group_key, count(*) AS total_orders FROM bronze
UNION ALL BY NAME
SELECT 'dead_letters' AS table_name, rejection_reason AS group_key, count(*) AS total_orders
FROM letters WHERE rejection_reason IS NOT NULL GROUP BY rejection_reason
UNION ALL BY NAME
SELECT unnest(['silver', 'warehouse']) AS table_name, 'all' AS group_key, count(*) AS total_orders,
       sum(revenue_usd)::DECIMAL(20, 4) AS total_revenue_usd
FROM silver
