WITH parsed AS (${typed_feed})
SELECT row_id, file_name, order_date FROM (${loaded_rows})
