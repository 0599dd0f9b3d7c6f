WITH cells AS (
    SELECT DISTINCT letter_id, column_name, old_value, true AS is_column
    FROM dead_letters UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (order_id, ${order_details}))
)
SELECT fix_id, letter_id, column_name, old_value, new_value,
       CASE WHEN letter_id IS NULL OR letter_id NOT IN (SELECT letter_id FROM dead_letters) THEN 'unknown letter'
            WHEN is_column IS NULL THEN 'unknown column'
            WHEN row_number() OVER (PARTITION BY letter_id, column_name ORDER BY fixed_at DESC, fix_id DESC) > 1
                THEN 'overridden'
            WHEN old_value IS NOT DISTINCT FROM new_value THEN 'no change'
            ELSE 'applied' END AS effect
FROM reject_fixes LEFT JOIN cells USING (letter_id, column_name)
