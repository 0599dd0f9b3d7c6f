-- The text rows of `raw` with their date and numbers read.
SELECT * REPLACE (
    CASE WHEN order_date SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}'
         THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date,
    try_cast(if(size SIMILAR TO number, size, NULL) AS DECIMAL(5, 2)) AS size,
    try_cast(if(base_price_usd SIMILAR TO number, base_price_usd, NULL) AS DECIMAL(15, 4)) AS base_price_usd,
    try_cast(if(discount_percent SIMILAR TO number, discount_percent, NULL) AS DECIMAL(38, 2)) AS discount_percent,
    try_cast(if(final_price_usd SIMILAR TO number, final_price_usd, NULL) AS DECIMAL(15, 4)) AS final_price_usd,
    try_cast(try_cast(if(units_sold SIMILAR TO number, units_sold, NULL) AS DECIMAL(18, 0)) AS INT) AS units_sold,
    try_cast(if(revenue_usd SIMILAR TO number, revenue_usd, NULL) AS DECIMAL(15, 4)) AS revenue_usd,
    try_cast(if(customer_rating SIMILAR TO number, customer_rating, NULL) AS DECIMAL(3, 2)) AS customer_rating
), units_sold IS NULL AS units_missing, order_date IS NULL AS date_missing
FROM (SELECT *, ${number_pattern} AS number FROM raw)
