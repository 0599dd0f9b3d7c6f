SELECT order_id, order_date, brand, model_name, sales_channel, country, units_sold, revenue_usd
FROM silver_orders
WHERE order_date BETWEEN DATE '2024-11-15' AND DATE '2025-01-15'
