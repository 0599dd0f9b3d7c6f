-- Means are rounded half away from zero in whole numbers, because decimal division gives a double.
sum(revenue_usd)::DECIMAL(20, 4) AS total_revenue_usd,
sum(units_sold)::BIGINT AS total_units_sold,
count(*) AS total_orders,
round(
    (sign(sum(customer_rating))
        * (((abs(sum(customer_rating)) * 2000000)::HUGEINT + count(customer_rating)) // (2 * count(customer_rating)))
    )::DECIMAL(18, 0) * 0.000001, 2
)::DECIMAL(3, 2) AS avg_customer_rating,
try_cast(
    (sign(sum(units_sold)) * ((abs(sum(units_sold)) * 20000 + count(units_sold)) // (2 * count(units_sold)))
    )::DECIMAL(24, 0) * 0.0001 AS DECIMAL(10, 4)
) AS avg_units_per_order
