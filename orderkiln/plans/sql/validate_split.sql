SELECT row_id, order_id, rejection_reason FROM (${cleaned_feed})
