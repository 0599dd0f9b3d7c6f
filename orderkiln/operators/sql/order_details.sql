order_date, brand, model_name, category, gender, size, color, base_price_usd, discount_percent,
final_price_usd, units_sold, revenue_usd, payment_method, sales_channel, country,
customer_income_level, customer_rating
