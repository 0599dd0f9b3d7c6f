SELECT row_id, discount_percent, units_sold FROM (${cleaned_bronze})
