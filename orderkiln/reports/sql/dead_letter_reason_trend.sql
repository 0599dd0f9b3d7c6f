WITH letters AS (SELECT DISTINCT * FROM dead_letters),
runs AS (SELECT run_id, min(rejected_at) AS first_rejected_at, count(*) AS run_letters FROM letters GROUP BY run_id),
grid AS (SELECT *, unnest((SELECT list(DISTINCT rejection_reason) FROM letters)) AS rejection_reason FROM runs)
SELECT run_id, rejection_reason, first_rejected_at, count(letter_id) AS rejected_rows,
       rejected_rows / run_letters AS share_of_run,
       rejected_rows - lag(rejected_rows) OVER (PARTITION BY rejection_reason ORDER BY run_id) AS change_from_previous
FROM grid LEFT JOIN letters USING (run_id, rejection_reason)
GROUP BY run_id, rejection_reason, first_rejected_at, run_letters
