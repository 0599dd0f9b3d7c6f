SELECT row_id, discount_amount FROM (${cleaned_bronze})
