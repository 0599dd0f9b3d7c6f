WITH lines AS (${parsed_lines}),
raw AS (SELECT line_id AS row_id, * FROM lines WHERE NOT is_header AND NOT malformed),
judged AS (
    SELECT file_name,
           ('order_id' IN header
                AND (order_id IS NULL OR row_number() OVER (PARTITION BY file_name, order_id ORDER BY row_id) > 1))
               OR ('brand' IN header AND brand IS NULL)
               OR ('units_sold' IN header AND units_sold IS NULL)
               OR ('base_price_usd' IN header AND base_price_usd IS NULL)
               OR coalesce(discount_percent, 0) NOT BETWEEN 0 AND 100 AS rejected,
           CASE WHEN 'units_sold' NOT IN header THEN revenue_usd
                WHEN 'base_price_usd' IN header AND 'discount_percent' IN header
                    THEN base_price_usd::DECIMAL(24, 4) * 0.01 * units_sold
                         * (100 - try_cast(coalesce(discount_percent, 0) AS DECIMAL(5, 2)))
                WHEN 'final_price_usd' IN header THEN final_price_usd::DECIMAL(20, 4) * units_sold
                ELSE revenue_usd END AS revenue
    FROM (${typed_rows})
)
SELECT file_name, count(*) FILTER (NOT rejected) AS valid_rows, count(*) FILTER (rejected) AS rejected_rows,
       sum(try_cast(round(revenue, 4) AS DECIMAL(15, 4))) FILTER (NOT rejected)::DECIMAL(20, 4) AS total_revenue_usd
FROM (SELECT file_name FROM lines WHERE is_header) LEFT JOIN judged USING (file_name)
GROUP BY file_name
