-- uses: fact_application_line
WITH st AS (
    SELECT code AS k, group_name AS stage FROM ref_codes WHERE list_name = 'status'
    UNION ALL SELECT -1, 'Unknown exit'
)
SELECT s.stage AS funnel_stage, avg(x.daysinpreviousstage) AS avg_days_in_stage
FROM fact_application_line x LEFT JOIN st s ON s.k = x.statusfromkey
GROUP BY 1
