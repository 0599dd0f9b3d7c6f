SELECT row_id, order_date, size, base_price_usd, discount_percent, final_price_usd, units_sold, revenue_usd,
       customer_rating
FROM (${typed_feed})
