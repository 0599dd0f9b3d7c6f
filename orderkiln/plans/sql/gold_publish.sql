WITH silver AS (SELECT * FROM silver_orders)
SELECT *, true AS published, candidate_rows - null_key_rows AS stored_rows,
       (SELECT count(*) FROM silver) - null_key_orders AS stored_orders
FROM (${gold_key_checks})
