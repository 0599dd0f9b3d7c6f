WITH cells AS (
    SELECT letter_id, column_name, value, 0 AS is_fix, NULL AS fixed_at, NULL AS fix_id
    FROM (SELECT DISTINCT letter_id, order_id, ${order_details} FROM dead_letters)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, ${order_details}))
),
fixes AS (
    SELECT letter_id, column_name, new_value, 1, fixed_at, fix_id
    FROM reject_fixes SEMI JOIN cells USING (letter_id, column_name)
),
latest AS (
    SELECT letter_id AS row_id, column_name, CASE WHEN value NOT IN (${missing_tokens}) THEN value END AS value
    FROM (SELECT * FROM cells SEMI JOIN fixes USING (letter_id) UNION ALL SELECT * FROM fixes)
    QUALIFY row_number() OVER (PARTITION BY letter_id, column_name ORDER BY is_fix DESC, fixed_at DESC, fix_id DESC) = 1
),
raw AS (PIVOT latest ON column_name IN (order_id, ${order_details}) USING max(value) GROUP BY row_id),
typed AS (${typed_rows})
SELECT row_id AS letter_id, order_id,
       CASE WHEN fault IS NOT NULL THEN 'still invalid'
            WHEN order_id IN (SELECT order_id FROM silver_orders) THEN 'already in silver'
            WHEN row_id < max(row_id) OVER (PARTITION BY order_id, fault) THEN 'superseded'
            ELSE 'recovered' END AS outcome,
       fault AS rejection_reason,
       CASE WHEN fault IS NULL AND order_id NOT IN (SELECT order_id FROM silver_orders)
             AND row_id = max(row_id) OVER (PARTITION BY order_id, fault) THEN revenue_usd END AS revenue_usd
FROM (${cleaned_rows})
