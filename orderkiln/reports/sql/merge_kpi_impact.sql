WITH batch AS (${silver_from_bronze}),
old_gold AS (WITH silver AS (SELECT * FROM silver_orders) ${stacked_gold}),
new_gold AS (
    WITH silver AS (SELECT * FROM silver_orders ANTI JOIN batch USING (order_id) UNION ALL SELECT * FROM batch)
    ${stacked_gold}
)
SELECT gold_table, group_key, coalesce(o.total_orders, 0) AS orders_before,
       coalesce(n.total_orders, 0) - orders_before AS order_change,
       coalesce(o.total_revenue_usd, 0) AS revenue_before_usd,
       (coalesce(n.total_revenue_usd, 0) - revenue_before_usd)::DECIMAL(20, 4) AS revenue_change_usd
FROM old_gold AS o FULL JOIN new_gold AS n USING (gold_table, group_key)
WHERE order_change <> 0 OR revenue_change_usd <> 0
