WITH days AS (
    SELECT brand, country, order_date, count(*) AS day_orders,
           coalesce(sum(revenue_usd), 0)::DECIMAL(20, 4) AS day_revenue_usd
    FROM silver_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, sum(past.day_revenue_usd) FILTER (past.order_date > now.order_date - 7)::DECIMAL(20, 4) AS revenue_7d_usd,
       sum(past.day_revenue_usd)::DECIMAL(20, 4) AS revenue_28d_usd, sum(past.day_orders)::BIGINT AS orders_28d
FROM days AS now JOIN days AS past
    ON past.brand IS NOT DISTINCT FROM now.brand AND past.country IS NOT DISTINCT FROM now.country
   AND past.order_date BETWEEN now.order_date - 27 AND now.order_date
GROUP BY ALL
