SELECT * EXCLUDE (ingestion_timestamp) FROM bronze_orders
