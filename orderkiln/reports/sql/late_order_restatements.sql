WITH pairs AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, date_trunc('month', arrived_at)::DATE AS arrival_month,
           date_diff('month', order_month, arrival_month)::INT AS lag_months,
           count(*) AS added_orders, coalesce(sum(revenue_usd), 0)::DECIMAL(20, 4) AS added_revenue_usd
    FROM (${cleaned_feed})
    WHERE rejection_reason IS NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, sum(added_revenue_usd) OVER so_far::DECIMAL(20, 4) AS known_revenue_usd,
       sum(added_orders) OVER so_far / sum(added_orders) OVER (PARTITION BY order_month) AS known_share
FROM pairs
WINDOW so_far AS (PARTITION BY order_month ORDER BY arrival_month)
