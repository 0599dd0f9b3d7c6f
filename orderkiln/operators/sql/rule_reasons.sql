SELECT * FROM (VALUES
    (1, 'duplicate order_id'), (2, 'missing order_id'), (3, 'missing brand'), (4, 'missing units_sold'),
    (5, 'non-numeric value in units_sold'), (6, 'non-numeric value in base_price_usd'),
    (7, 'invalid discount_percent (outside 0-100)')
) AS rules (rule_number, rejection_reason)
