WITH received AS (
    UNPIVOT (SELECT row_id, order_id, ${order_details} FROM (${present_feed}))
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE raw_value
),
declared AS (
    SELECT * REPLACE (try_cast(discount_percent AS DECIMAL(5, 2)) AS discount_percent) FROM (${coerce_types})
),
readable AS (
    UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NOT NULL FROM declared)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE is_read
)
SELECT row_id, column_name,
       CASE WHEN is_read THEN NULL
            WHEN column_name = 'order_date' THEN 'bad date'
            WHEN NOT is_read THEN if(raw_value SIMILAR TO ${number_pattern}, 'overflow', 'not a number')
            WHEN length(raw_value) > CASE WHEN column_name IN ('order_id', 'brand', 'model_name', 'category') THEN 255
                                          WHEN column_name = 'country' THEN 100 ELSE 50 END THEN 'too long'
       END AS problem,
       raw_value
FROM received LEFT JOIN readable USING (row_id, column_name)
WHERE problem IS NOT NULL
