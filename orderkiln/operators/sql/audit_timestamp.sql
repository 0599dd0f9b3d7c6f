SELECT row_id, file_name, arrived_at, TIMESTAMP '2026-02-01 00:00:00' AS ingestion_timestamp FROM order_feed
