-- Whether or not the second attempt passes, what is stored are the orders that have every key.
WITH complete AS (
    SELECT * FROM silver_orders WHERE COLUMNS(['brand', 'year', 'month', 'sales_channel', 'country']) IS NOT NULL
),
attempts AS (
    (WITH silver AS (SELECT * FROM complete) SELECT 1 AS attempt, * FROM (${gold_key_checks}))
    UNION ALL
    (WITH silver AS (SELECT * FROM silver_orders) SELECT 2, * FROM (${gold_key_checks}))
)
SELECT *, sum(null_key_rows) OVER (PARTITION BY attempt) = 0 AS published,
       first_value(candidate_rows) OVER (PARTITION BY gold_table ORDER BY attempt) AS stored_rows,
       (SELECT count(*) FROM complete) AS stored_orders
FROM attempts
