-- uses: dim_consultant, fact_placement
SELECT consultantkey, count(*) AS months, coalesce(max(run), 0) AS longest_run,
       max(month - to_months(run::INTEGER - 1)) FILTER (run > 0 AND run = longest)::DATE AS longest_run_start, arg_max(run, month) AS current_run
FROM (
    SELECT *, max(run) OVER (PARTITION BY consultantkey) AS longest FROM (
        SELECT m.consultantkey, m.month, CASE WHEN p THEN 0 ELSE date_diff('month', coalesce(
            max(CASE WHEN p THEN month END) OVER (PARTITION BY consultantkey ORDER BY month),
            min(month) OVER (PARTITION BY consultantkey) - INTERVAL 1 MONTH), month) END AS run
        FROM (
            SELECT c.consultantkey, s.month, EXISTS (FROM fact_placement f WHERE f.consultantkey = c.consultantkey
                   AND f.placeddatekey // 100 = year(s.month) * 100 + month(s.month)) AS p
            FROM dim_consultant c, (SELECT unnest(range(DATE '2023-01-01', DATE '2026-10-02', INTERVAL 1 MONTH)) AS month) s
            WHERE c.consultantkey <> -1 AND c.team IS NOT NULL
              AND s.month BETWEEN date_trunc('month', c.start_date) AND coalesce(date_trunc('month', c.leave_date), s.month)
        ) m
    )
)
GROUP BY consultantkey
