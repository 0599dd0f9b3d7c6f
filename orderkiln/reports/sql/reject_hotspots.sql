WITH firsts AS (
    SELECT * REPLACE (CASE WHEN file_name NOT IN (${missing_tokens}) THEN file_name END AS file_name)
    FROM (${cleaned_feed})
    WHERE NOT is_copy
),
patterns AS (
    SELECT file_name, country, sales_channel, payment_method, category,
           count(*) AS matching_rows, count(fault) AS rejected_rows,
           5 - bit_count(grouping(file_name, country, sales_channel, payment_method, category)) AS fixed,
           (SELECT count(*) FROM firsts) AS all_rows, (SELECT count(fault) FROM firsts) AS all_rejected
    FROM firsts
    GROUP BY CUBE (file_name, country, sales_channel, payment_method, category)
)
SELECT * EXCLUDE (fixed, all_rows, all_rejected), (rejected_rows / matching_rows) / (all_rejected / all_rows) AS lift
FROM patterns
WHERE fixed BETWEEN 1 AND 3 AND fixed = list_count([file_name, country, sales_channel, payment_method, category])
  AND rejected_rows >= 5 AND 200 * rejected_rows >= all_rejected
  AND rejected_rows * all_rows >= 2 * matching_rows * all_rejected
