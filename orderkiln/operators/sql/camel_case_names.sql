order_id AS orderId, order_date AS orderDate, brand, model_name AS modelName, category, gender, size, color,
base_price_usd AS basePriceUsd, discount_percent AS discountPercent, final_price_usd AS finalPriceUsd,
units_sold AS unitsSold, revenue_usd AS revenueUsd, payment_method AS paymentMethod,
sales_channel AS salesChannel, country, customer_income_level AS customerIncomeLevel,
customer_rating AS customerRating, year, month, day_of_week AS dayOfWeek, discount_amount AS discountAmount
