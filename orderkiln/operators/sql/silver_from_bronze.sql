SELECT order_id, ${order_details}, year, month, day_of_week, discount_amount, validation_timestamp
FROM (${cleaned_bronze})
WHERE rejection_reason IS NULL
