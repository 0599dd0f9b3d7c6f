WITH checks AS (
    SELECT row_id, [
        row_number() OVER (PARTITION BY order_id ORDER BY row_id) > 1, order_id IS NULL, brand IS NULL, units_missing,
        units_sold IS NULL AND NOT units_missing, base_price_usd IS NULL, discount_percent NOT BETWEEN 0 AND 100
    ] AS broken
    FROM (${typed_feed})
)
SELECT row_id, rule_number, rejection_reason, rule_number = min(rule_number) OVER (PARTITION BY row_id) AS is_first
FROM checks JOIN (${rule_reasons}) ON broken[rule_number]
