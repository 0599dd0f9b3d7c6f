SELECT order_id,
       CASE WHEN supplied_final_price_usd + final_price_usd + supplied_revenue_usd + revenue_usd IS NULL
                THEN 'not comparable'
            WHEN abs(supplied_final_price_usd - final_price_usd) > 0.01 THEN 'price differs'
            WHEN abs(supplied_revenue_usd - revenue_usd) > abs(0.01 * units_sold) THEN 'revenue differs'
       END AS finding,
       supplied_final_price_usd, final_price_usd, supplied_revenue_usd, revenue_usd,
       (supplied_revenue_usd - revenue_usd)::DECIMAL(20, 4) AS revenue_gap_usd
FROM (${cleaned_bronze})
WHERE rejection_reason IS NULL AND finding IS NOT NULL
