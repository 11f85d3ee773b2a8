-- uses: stage_status_history, dim_stage
SELECT month_end, coalesce(s.funnel_stage, 'Unknown exit') AS funnel_stage, count(*) AS open_applications,
       avg(date_diff('day', latest.at::DATE, month_end)) AS avg_days_waiting
FROM (
    SELECT m.month_end, bool_and(e.status_to_code IN (400, 500, 600)) AS is_open,
           max({'at': e.event_at, 'id': e.status_history_id, 'code': e.status_to_code}) AS latest
    FROM (SELECT last_day(unnest(range(DATE '2023-01-01', DATE '2026-10-02', INTERVAL 1 MONTH))::DATE) AS month_end) m
    JOIN stage_status_history e ON e.event_at::DATE <= m.month_end
    GROUP BY m.month_end, e.candidate_id, e.joborder_id
) LEFT JOIN dim_stage s ON s.stagekey = latest.code
WHERE is_open GROUP BY 1, 2
