WITH medians AS (
    SELECT brand, model_name, year, count(*) AS group_orders,
           list(base_price_usd ORDER BY base_price_usd)[(count(*) + 1) // 2] AS median_price_usd
    FROM silver_orders
    WHERE base_price_usd IS NOT NULL
    GROUP BY brand, model_name, year
)
SELECT order_id, brand, model_name, year, base_price_usd, median_price_usd, group_orders,
       base_price_usd / median_price_usd AS price_ratio
FROM silver_orders JOIN medians USING (brand, model_name, year)
WHERE group_orders >= 5 AND median_price_usd > 0
  AND (base_price_usd > 3 * median_price_usd OR 3 * base_price_usd < median_price_usd)
