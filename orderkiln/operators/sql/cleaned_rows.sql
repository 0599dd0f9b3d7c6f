-- The rows of `typed` with their own first fault, their rejection reason and the values of silver.
WITH judged AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY row_id) > 1 AS is_copy,
           CASE WHEN order_id IS NULL THEN 'missing order_id'
                WHEN brand IS NULL THEN 'missing brand'
                WHEN units_missing THEN 'missing units_sold'
                WHEN units_sold IS NULL THEN 'non-numeric value in units_sold'
                WHEN base_price_usd IS NULL THEN 'non-numeric value in base_price_usd'
                WHEN discount_percent NOT BETWEEN 0 AND 100 THEN 'invalid discount_percent (outside 0-100)'
           END AS fault,
           try_cast(coalesce(discount_percent, 0) AS DECIMAL(5, 2)) AS discount,
           base_price_usd::DECIMAL(24, 4) * 0.01 AS hundredth
    FROM typed
)
SELECT * REPLACE (
           discount AS discount_percent,
           coalesce(units_sold, 0) AS units_sold,
           try_cast(round(hundredth * (100 - discount), 4) AS DECIMAL(15, 4)) AS final_price_usd,
           try_cast(round(hundredth * (100 - discount) * coalesce(units_sold, 0), 4) AS DECIMAL(15, 4)) AS revenue_usd
       ),
       year(order_date)::INT AS year,
       monthname(order_date) AS month,
       dayname(order_date) AS day_of_week,
       try_cast(round(hundredth * discount, 4) AS DECIMAL(15, 4)) AS discount_amount,
       TIMESTAMP '2026-02-01 00:00:00' AS validation_timestamp,
       final_price_usd AS supplied_final_price_usd,
       revenue_usd AS supplied_revenue_usd,
       CASE WHEN is_copy THEN 'duplicate order_id' ELSE fault END AS rejection_reason
FROM judged
