SELECT row_id, order_date FROM (${typed_feed})
