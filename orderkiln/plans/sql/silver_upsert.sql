WITH changed AS (
    SELECT * EXCLUDE (validation_timestamp) FROM (${silver_from_bronze})
    EXCEPT
    SELECT * EXCLUDE (validation_timestamp) FROM silver_orders
)
SELECT * FROM silver_orders ANTI JOIN changed USING (order_id)
UNION ALL
SELECT *, TIMESTAMP '2026-02-01 00:00:00' FROM changed
