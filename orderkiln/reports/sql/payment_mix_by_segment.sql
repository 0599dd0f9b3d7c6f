SELECT country, sales_channel, customer_income_level,
       count(*) FILTER (payment_method = 'Card') AS card_orders,
       count(*) FILTER (payment_method = 'Cash') AS cash_orders,
       count(*) FILTER (payment_method = 'Wallet') AS wallet_orders,
       count(*) FILTER (payment_method = 'Bank Transfer') AS bank_transfer_orders,
       count(*) FILTER (coalesce(payment_method, '') NOT IN ('Card', 'Cash', 'Wallet', 'Bank Transfer'))
           AS other_orders,
       count(*) AS total_orders, coalesce(sum(revenue_usd), 0)::DECIMAL(20, 4) AS total_revenue_usd
FROM silver_orders
GROUP BY ALL
