-- uses: fact_application_line
WITH st AS (
    SELECT code AS k, group_name AS stage FROM ref_codes WHERE list_name = 'status'
    UNION ALL SELECT -1, 'Unknown exit'
), l AS (
    SELECT f.stage AS from_stage, t.stage AS to_stage, x.daysinpreviousstage AS d
    FROM fact_application_line x LEFT JOIN st f ON f.k = x.statusfromkey LEFT JOIN st t ON t.k = x.statustokey
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY from_stage, to_stage ORDER BY d) - 1 AS pos,
           count(d) OVER (PARTITION BY from_stage, to_stage) AS n
    FROM l
)
SELECT from_stage, to_stage, count(*) AS transitions,
       CAST(max(CASE WHEN d IS NOT NULL AND pos = (n - 1) // 2 THEN d END) AS INTEGER) AS median_days
FROM ranked GROUP BY 1, 2
