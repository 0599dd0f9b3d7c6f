SELECT row_id, order_date, year, month, day_of_week FROM (${cleaned_bronze})
