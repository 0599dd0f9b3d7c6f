WITH counts AS (
    SELECT file_name, column_name, value, count(*) AS n
    FROM (${present_feed}) UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (brand, country, category, gender, payment_method, sales_channel, customer_income_level)
    )
    GROUP BY ALL
),
excesses AS (
    SELECT *, sum(n) OVER (PARTITION BY file_name, column_name)::BIGINT AS rows_in_file,
           sum(n) OVER (PARTITION BY column_name, value) / sum(n) OVER (PARTITION BY column_name) AS usual_share,
           greatest(n / rows_in_file - usual_share, 0) AS excess
    FROM counts
)
SELECT file_name, column_name, rows_in_file, sum(excess) AS distance,
       first(value ORDER BY excess DESC, value NULLS FIRST) AS inflated_value, max(excess) AS excess_share
FROM excesses
GROUP BY ALL
