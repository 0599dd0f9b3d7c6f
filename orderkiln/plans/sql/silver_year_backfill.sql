WITH reloaded AS (SELECT * FROM (${silver_from_bronze}) WHERE year = 2024),
merged AS (
    SELECT *, NULL AS from_bronze FROM silver_orders ANTI JOIN reloaded USING (order_id)
    WHERE year(order_date) IS DISTINCT FROM 2024
    UNION ALL
    SELECT *, true FROM reloaded
)
SELECT year(order_date)::INT AS order_year, count(*) AS total_orders, count(from_bronze) AS reloaded_orders,
       sum(units_sold)::BIGINT AS total_units_sold, sum(revenue_usd)::DECIMAL(20, 4) AS total_revenue_usd
FROM merged
GROUP BY 1
