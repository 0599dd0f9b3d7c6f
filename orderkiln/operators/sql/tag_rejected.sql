SELECT row_id, order_id, fault AS rejection_reason FROM (${cleaned_feed})
