WITH repeated AS (
    SELECT * FROM (${present_feed}) WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) > 1
),
differing AS (
    SELECT order_id, place, name
    FROM (SELECT order_id, unnest(${detail_cells}, recursive := true) FROM repeated)
    GROUP BY ALL
    HAVING count(DISTINCT [value]) > 1
)
SELECT order_id, count(*) AS copy_count, count(DISTINCT file_name) AS file_count,
       count(DISTINCT [${order_details}]) AS version_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       (SELECT coalesce(string_agg(name, ',' ORDER BY place), '') FROM differing WHERE order_id = repeated.order_id)
           AS differing_columns
FROM repeated
GROUP BY order_id
