WITH checked AS (
    SELECT *, CASE WHEN row_id IN (SELECT row_id FROM (${conform_schema})) THEN row_id END AS bad_row_id
    FROM (${typed_feed})
)
SELECT file_name, if(count(bad_row_id) = 0, 'loaded', 'refused') AS status,
       count(bad_row_id) AS bad_rows, min(bad_row_id) AS first_bad_row_id,
       if(bad_rows = 0, count(*), 0) AS bronze_rows,
       CASE WHEN bad_rows = 0 THEN sum(units_sold)::BIGINT END AS total_units_sold,
       CASE WHEN bad_rows = 0 THEN sum(revenue_usd)::DECIMAL(20, 4) END AS supplied_revenue_usd
FROM checked
GROUP BY file_name
