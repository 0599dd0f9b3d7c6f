WITH brands AS (
    SELECT brand, count(*) AS n, list(revenue_usd ORDER BY revenue_usd) AS ascending
    FROM silver_orders
    WHERE revenue_usd IS NOT NULL
    GROUP BY brand
)
SELECT brand, n AS order_count, ascending[(25 * n + 99) // 100] AS p25_usd, ascending[(50 * n + 99) // 100] AS p50_usd,
       ascending[(75 * n + 99) // 100] AS p75_usd, ascending[(95 * n + 99) // 100] AS p95_usd,
       ascending[(99 * n + 99) // 100] AS p99_usd
FROM brands
