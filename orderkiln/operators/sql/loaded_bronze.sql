SELECT row_id, file_name, order_id, ${order_details}, TIMESTAMP '2026-02-01 00:00:00' AS ingestion_timestamp
FROM (SELECT * EXCLUDE (file_name, order_date) FROM (${present_feed})) JOIN (${parse_source_date}) USING (row_id)
