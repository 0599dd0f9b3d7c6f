SELECT brand, category, gender, size, sum(units_sold)::BIGINT AS total_units_sold,
       total_units_sold / sum(total_units_sold) OVER curve AS unit_share,
       sum(total_units_sold) OVER (curve ORDER BY size) / sum(total_units_sold) OVER curve AS cumulative_share,
       row_number() OVER (curve ORDER BY total_units_sold DESC, size) = 1 AS is_top_size
FROM silver_orders
WHERE size IS NOT NULL AND units_sold > 0
GROUP BY brand, category, gender, size
WINDOW curve AS (PARTITION BY brand, category, gender)
