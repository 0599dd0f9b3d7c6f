WITH raw AS (SELECT DISTINCT * FROM dead_letters ANTI JOIN silver_orders USING (order_id) WHERE order_id IS NOT NULL)
SELECT order_id, count(*) OVER letters AS letter_count, min(rejected_at) OVER letters AS first_rejected_at,
       ((SELECT max(rejected_at)::DATE FROM dead_letters) - first_rejected_at::DATE)::INT AS age_days,
       rejection_reason AS last_reason, revenue_usd AS claimed_revenue_usd
FROM (${typed_rows})
WINDOW letters AS (PARTITION BY order_id)
QUALIFY row_number() OVER (letters ORDER BY rejected_at DESC, letter_id DESC) = 1
