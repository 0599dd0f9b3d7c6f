WITH judged AS (${cleaned_feed}),
steps (step_number, label, row_count) AS (
    SELECT 0, 'read', count(*) FROM judged
    UNION ALL
    SELECT rule_number, rejection_reason, count(row_id)
    FROM (${rule_reasons}) LEFT JOIN judged USING (rejection_reason) GROUP BY ALL
    UNION ALL
    SELECT 8, 'rejected', count(rejection_reason) FROM judged
    UNION ALL
    SELECT 9, 'valid', count(*) - count(rejection_reason) FROM judged
)
SELECT *, sum(CASE WHEN step_number = 0 THEN row_count WHEN step_number <= 7 THEN -row_count END)
              OVER (ORDER BY step_number)::BIGINT AS rows_left
FROM steps
