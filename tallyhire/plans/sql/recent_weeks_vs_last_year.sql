-- uses: fact_application_line, dim_consultant, dim_date
SELECT CASE WHEN l.consultantkey = -1 THEN 'Unknown' ELSE c.team END AS team, l.week_start, strftime(l.week_start, '%G-W%V') AS iso_week,
       printf('FW%02d', d.fiscal_week_number) AS fiscal_week,
       count(*) FILTER (now AND statustokey = 400) AS cvs_sent, count(*) FILTER (now AND statustokey = 500) AS interviews,
       count(*) FILTER (now AND statustokey = 600) AS offers, count(*) FILTER (now AND statustokey = 800) AS placed,
       count(*) FILTER (NOT now AND statustokey = 400) AS cvs_sent_year_ago, count(*) FILTER (NOT now AND statustokey = 500) AS interviews_year_ago,
       count(*) FILTER (NOT now AND statustokey = 600) AS offers_year_ago, count(*) FILTER (NOT now AND statustokey = 800) AS placed_year_ago
FROM (
    SELECT *, event_at >= DATE '2026-07-27' AS now, date_trunc('week', event_at + CASE WHEN event_at >= DATE '2026-07-27' THEN INTERVAL 0 DAY ELSE INTERVAL 364 DAY END)::DATE AS week_start
    FROM fact_application_line
    WHERE statustokey IN (400, 500, 600, 800) AND (event_at >= DATE '2026-07-27' AND event_at < DATE '2026-10-26' OR event_at >= DATE '2025-07-28' AND event_at < DATE '2025-10-27')
) l LEFT JOIN dim_consultant c USING (consultantkey) JOIN dim_date d ON d.date = l.week_start
GROUP BY ALL
