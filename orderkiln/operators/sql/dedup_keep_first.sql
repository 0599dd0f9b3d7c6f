SELECT row_id, ids.order_id, ${order_details}, count(*) OVER (PARTITION BY ids.order_id) - 1 AS copies_dropped
FROM order_feed JOIN (SELECT row_id, order_id FROM (${present_feed})) AS ids USING (row_id)
QUALIFY row_number() OVER (PARTITION BY ids.order_id ORDER BY row_id) = 1
