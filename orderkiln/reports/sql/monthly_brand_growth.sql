WITH months AS (
    SELECT brand, date_trunc('month', order_date)::DATE AS month_start,
           coalesce(sum(revenue_usd), 0)::DECIMAL(20, 4) AS revenue
    FROM silver_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT now.brand, now.month_start, now.revenue AS total_revenue_usd,
       sum(now.revenue) OVER (PARTITION BY now.brand, year(now.month_start) ORDER BY now.month_start)::DECIMAL(20, 4)
           AS ytd_revenue_usd,
       (now.revenue - m.revenue) / m.revenue AS mom_growth, (now.revenue - y.revenue) / y.revenue AS yoy_growth
FROM months AS now
LEFT JOIN months AS m
    ON m.brand IS NOT DISTINCT FROM now.brand AND m.month_start = now.month_start - INTERVAL 1 MONTH AND m.revenue > 0
LEFT JOIN months AS y
    ON y.brand IS NOT DISTINCT FROM now.brand AND y.month_start = now.month_start - INTERVAL 1 YEAR AND y.revenue > 0
