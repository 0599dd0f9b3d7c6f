WITH ids (table_name, order_id) AS (
    SELECT 'bronze_orders', order_id FROM bronze_orders
    UNION ALL SELECT 'silver_orders', order_id FROM silver_orders
    UNION ALL SELECT 'warehouse_orders', order_id FROM warehouse_orders
)
SELECT table_name, order_id, if(order_id IS NULL, 'null key', 'repeated key') AS violation, count(*) AS row_count
FROM ids
GROUP BY ALL
HAVING order_id IS NULL OR count(*) > 1
