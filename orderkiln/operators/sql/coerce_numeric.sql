SELECT * EXCLUDE (order_date) FROM (${coerce_types})
