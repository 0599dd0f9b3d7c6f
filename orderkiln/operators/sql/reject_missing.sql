SELECT row_id, order_id, brand, units_sold,
       'missing ' || CASE WHEN order_id IS NULL THEN 'order_id' WHEN brand IS NULL THEN 'brand' ELSE 'units_sold' END
           AS rejection_reason
FROM (${present_feed})
WHERE order_id IS NULL OR brand IS NULL OR units_sold IS NULL
