WITH sound AS (
    SELECT *, (order_date, brand, sales_channel, country, units_sold, revenue_usd, customer_rating) AS watched
    FROM (${cleaned_feed})
    WHERE fault IS NULL
),
openings AS (
    SELECT * FROM sound
    QUALIFY watched IS DISTINCT FROM lag(watched) OVER (PARTITION BY order_id ORDER BY arrived_at, row_id)
)
SELECT order_id, row_number() OVER history AS version_number, row_id,
       order_date, brand, sales_channel, country, units_sold, revenue_usd, customer_rating,
       arrived_at AS valid_from, lead(arrived_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY order_id ORDER BY arrived_at, row_id)
