-- The export with null for missing values.
SELECT row_id, file_name, arrived_at,
       CASE WHEN COLUMNS(* EXCLUDE (row_id, file_name, arrived_at)) NOT IN (${missing_tokens})
            THEN COLUMNS(* EXCLUDE (row_id, file_name, arrived_at)) END
FROM order_feed
