WITH copies AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS copies
    FROM warehouse_orders
    QUALIFY row_number() OVER (PARTITION BY order_id) = 1
)
SELECT order_id,
       CASE WHEN order_id IS NULL THEN 'null id'
            WHEN s.order_id IS NULL THEN 'not in silver'
            WHEN copies IS NULL THEN 'not in warehouse'
            WHEN copies > 1 THEN 'repeated'
            WHEN s.order_date IS DISTINCT FROM w.order_date OR s.brand IS DISTINCT FROM w.brand
              OR s.sales_channel IS DISTINCT FROM w.sales_channel OR s.country IS DISTINCT FROM w.country
              OR s.units_sold IS DISTINCT FROM w.units_sold
              OR (s.revenue_usd IS NULL) <> (w.revenue_usd IS NULL) OR abs(s.revenue_usd - w.revenue_usd) > 0.00005
              OR (s.customer_rating IS NULL) <> (w.customer_rating IS NULL)
              OR abs(s.customer_rating - w.customer_rating) > 0.00005 THEN 'values differ'
       END AS finding,
       coalesce(copies, 0) AS warehouse_rows, s.revenue_usd AS silver_revenue_usd
FROM silver_orders AS s FULL JOIN copies AS w USING (order_id)
WHERE finding IS NOT NULL
