WITH new_silver AS (${silver_from_bronze}),
cells AS (
    SELECT order_id, side, unnest(${detail_cells}, recursive := true)
    FROM (SELECT 'old' AS side, * FROM silver_orders UNION ALL SELECT 'new', * FROM new_silver)
),
changed AS (
    SELECT order_id, string_agg(name, ',' ORDER BY place) AS changed_columns
    FROM cells AS a JOIN cells AS b USING (order_id, place, name)
    WHERE a.side < b.side AND a.value IS DISTINCT FROM b.value
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN o.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed'
            WHEN changed_columns IS NOT NULL THEN 'changed' END AS change_type,
       changed_columns, o.revenue_usd AS old_revenue_usd, n.revenue_usd AS new_revenue_usd
FROM silver_orders AS o FULL JOIN new_silver AS n USING (order_id) LEFT JOIN changed USING (order_id)
WHERE change_type IS NOT NULL
