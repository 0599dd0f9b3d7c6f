SELECT row_id, units_sold, revenue_usd FROM (${cleaned_bronze})
