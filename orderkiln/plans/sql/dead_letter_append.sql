SELECT * EXCLUDE (letter_id) FROM dead_letters
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM dead_letters), order_id, ${order_details},
       rejection_reason, TIMESTAMP '2026-02-01 00:00:00'
FROM (${present_feed}) JOIN (SELECT row_id, rejection_reason FROM (${cleaned_feed})) USING (row_id)
WHERE rejection_reason IS NOT NULL
