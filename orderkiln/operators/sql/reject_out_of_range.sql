SELECT row_id, discount_percent, 'invalid discount_percent (outside 0-100)' AS rejection_reason
FROM order_feed
WHERE row_id IN (SELECT row_id FROM (${typed_feed}) WHERE discount_percent NOT BETWEEN 0 AND 100)
