SELECT min(letter_id) AS first_letter_id, order_id, ${order_details}, rejection_reason,
       count(DISTINCT letter_id) AS letter_count, count(DISTINCT run_id) AS run_count,
       min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at
FROM dead_letters
GROUP BY ALL
