SELECT order_id, 'category' AS column_name, category AS found_value
FROM silver_orders WHERE category NOT IN ('Running', 'Lifestyle', 'Basketball', 'Training', 'Gym')
UNION ALL
SELECT order_id, 'gender', gender FROM silver_orders WHERE gender NOT IN ('Men', 'Women', 'Unisex')
UNION ALL
SELECT order_id, 'payment_method', payment_method
FROM silver_orders WHERE payment_method NOT IN ('Card', 'Cash', 'Wallet', 'Bank Transfer')
UNION ALL
SELECT order_id, 'sales_channel', sales_channel FROM silver_orders WHERE sales_channel NOT IN ('Retail Store', 'Online')
UNION ALL
SELECT order_id, 'customer_income_level', customer_income_level
FROM silver_orders WHERE customer_income_level NOT IN ('Low', 'Medium', 'High')
UNION ALL
SELECT order_id, 'discount_percent', discount_percent::VARCHAR
FROM silver_orders WHERE discount_percent NOT BETWEEN 0 AND 30
UNION ALL
SELECT order_id, 'units_sold', units_sold::VARCHAR FROM silver_orders WHERE units_sold NOT BETWEEN 1 AND 4
UNION ALL
SELECT order_id, 'customer_rating', customer_rating::VARCHAR
FROM silver_orders WHERE customer_rating NOT BETWEEN 3 AND 5
