WITH texts AS (
    SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR
    FROM (SELECT * REPLACE (strftime(order_date, '%d/%m/%Y') AS order_date) FROM bronze_orders)
)
SELECT order_id, ${order_details}, rejection_reason, TIMESTAMP '2026-02-01 00:00:00' AS rejected_at
FROM texts JOIN (SELECT row_id, rejection_reason FROM (${cleaned_bronze})) USING (row_id)
WHERE rejection_reason IS NOT NULL
