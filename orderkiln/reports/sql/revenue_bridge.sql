WITH cleaned AS (${cleaned_feed}),
steps (step_number, label, amount) AS (
    SELECT 0, 'claimed', sum(supplied_revenue_usd) FROM cleaned
    UNION ALL
    SELECT rule_number, rejection_reason, -sum(supplied_revenue_usd)
    FROM (${rule_reasons}) LEFT JOIN cleaned USING (rejection_reason) GROUP BY ALL
    UNION ALL
    SELECT 8, 'recomputed amounts', sum(coalesce(revenue_usd, 0) - coalesce(supplied_revenue_usd, 0))
    FROM cleaned WHERE rejection_reason IS NULL
)
SELECT step_number, label, coalesce(amount, 0)::DECIMAL(20, 4) AS amount_usd,
       sum(amount_usd) OVER (ORDER BY step_number)::DECIMAL(20, 4) AS balance_usd
FROM steps
