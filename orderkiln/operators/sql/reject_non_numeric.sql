SELECT row_id, text.units_sold, text.base_price_usd,
       CASE WHEN typed.units_sold IS NULL AND NOT units_missing THEN 'non-numeric value in units_sold'
            WHEN typed.base_price_usd IS NULL THEN 'non-numeric value in base_price_usd' END AS rejection_reason
FROM (${present_feed}) AS text JOIN (${typed_feed}) AS typed USING (row_id)
WHERE rejection_reason IS NOT NULL
