-- How late status changes reach the log, per month of the change.
WITH log AS (SELECT DISTINCT * FROM crm_status_history)
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS changes,
       sum(CAST(date_diff('day', CAST(date AS DATE), CAST(date_modified AS DATE)) > 1 AS INTEGER)) AS late_changes,
       CAST(max(date_diff('day', CAST(date AS DATE), CAST(date_modified AS DATE))) AS INTEGER) AS max_lag_days
FROM log GROUP BY 1
