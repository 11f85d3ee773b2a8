-- uses: stage_status_history
SELECT path, steps, count(*) AS reached, count(*) FILTER (last) AS ended, avg(days) AS avg_days
FROM (
    SELECT string_agg(status_to_code::VARCHAR, '>') OVER w AS path, row_number() OVER w AS steps,
           date_diff('day', first_value(event_at) OVER w, event_at) AS days,
           lead(status_history_id) OVER w IS NULL AS last
    FROM stage_status_history
    WINDOW w AS (PARTITION BY candidate_id, joborder_id ORDER BY event_at, status_history_id)
)
GROUP BY path, steps
