SELECT brand,
       CASE WHEN coalesce(discount_percent, 0) = 0 THEN 'none' WHEN discount_percent < 0 THEN 'other'
            WHEN discount_percent <= 10 THEN 'up to 10' WHEN discount_percent <= 20 THEN 'up to 20'
            WHEN discount_percent <= 30 THEN 'up to 30' ELSE 'other' END AS discount_band,
       count(*) AS total_orders, coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold,
       coalesce(sum(revenue_usd), 0)::DECIMAL(20, 4) AS total_revenue_usd,
       coalesce(sum(discount_amount::DECIMAL(24, 4) * units_sold), 0)::DECIMAL(38, 4) AS discount_given_usd,
       total_orders / sum(total_orders) OVER (PARTITION BY brand) AS order_share
FROM silver_orders
GROUP BY 1, 2
