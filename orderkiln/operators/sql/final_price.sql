SELECT row_id, base_price_usd, discount_percent, final_price_usd FROM (${cleaned_bronze})
