WITH cleaned AS (${cleaned_feed})
SELECT order_id, bad.row_id AS first_row_id, bad.fault AS first_reason, count(*) AS sound_copies,
       min(sound.row_id) AS rescue_row_id, first(sound.revenue_usd ORDER BY sound.row_id) AS rescue_revenue_usd
FROM cleaned AS bad JOIN cleaned AS sound USING (order_id)
WHERE NOT bad.is_copy AND bad.fault IS NOT NULL AND sound.fault IS NULL
GROUP BY ALL
