SELECT ${camel_case_names}, validation_timestamp AS validationTimestamp FROM silver_orders
