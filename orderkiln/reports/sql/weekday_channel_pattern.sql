SELECT sales_channel, day_of_week, count(*) AS total_orders,
       coalesce(sum(revenue_usd), 0)::DECIMAL(20, 4) AS total_revenue_usd, count(DISTINCT order_date) AS trading_days,
       total_revenue_usd / trading_days AS revenue_per_day,
       total_orders / sum(total_orders) OVER (PARTITION BY sales_channel) AS order_share
FROM silver_orders
WHERE order_date IS NOT NULL AND day_of_week IS NOT NULL
GROUP BY sales_channel, day_of_week
