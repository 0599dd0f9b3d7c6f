WITH counts AS (
    SELECT country, order_date, count(*) AS orders
    FROM silver_orders
    WHERE country IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT * FROM (SELECT country, order_date FROM counts UNION SELECT country, order_date + 7 FROM counts) AS d
    WHERE order_date >= (SELECT min(order_date) + 56 FROM counts WHERE country = d.country)
      AND order_date <= (SELECT max(order_date) FROM counts)
),
figures AS (
    SELECT d.country, d.order_date, coalesce(sum(orders) FILTER (weeks_back = 0), 0)::BIGINT AS total_orders,
           coalesce(sum(orders) FILTER (weeks_back > 0), 0) / 8 AS expected_orders
    FROM (SELECT *, unnest(range(9))::INT AS weeks_back FROM days) AS d
    LEFT JOIN counts AS c ON c.country = d.country AND c.order_date = d.order_date - 7 * weeks_back
    GROUP BY ALL
)
SELECT *, CASE WHEN total_orders >= 5 AND total_orders > 3 * expected_orders THEN 'spike'
               WHEN expected_orders >= 5 AND expected_orders > 3 * total_orders THEN 'drop' ELSE 'normal' END AS status
FROM figures
