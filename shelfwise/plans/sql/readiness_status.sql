, cats AS (SELECT unnest(['replenish_data', 'replenish_model', 'allot_model', 'target_inventory']) AS category)
, newest AS (
    SELECT subject, arg_max(status, logged_at) AS status, max(logged_at) AS flag_time
    FROM ops_log WHERE log_kind = 'run_flag' AND day_date = DATE '2026-06-29' GROUP BY subject
)
SELECT c.category, DATE '2026-06-29' AS day_date,
       CASE WHEN n.flag_time IS NULL THEN 'missing' WHEN n.status = '1' THEN 'ready' ELSE 'failed' END AS state,
       n.flag_time
FROM cats c LEFT JOIN newest n ON n.subject = c.category
