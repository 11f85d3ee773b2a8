-- uses: fact_application
WITH l AS (
    SELECT CASE WHEN k = -1 THEN 'Unknown' ELSE
             'FY' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') || '/' || lpad(CAST((fy + 1) % 100 AS VARCHAR), 2, '0') END AS fiscal_year,
           CASE WHEN k = -1 THEN 'Unknown' ELSE 'FQ' || CAST(((m + 8) % 12) // 3 + 1 AS VARCHAR) END AS fiscal_quarter,
           CASE WHEN k = -1 THEN 'Unknown' ELSE 'P' || lpad(CAST((m + 8) % 12 + 1 AS VARCHAR), 2, '0') END AS fiscal_period,
           reachedinterview
    FROM (SELECT submitteddatekey AS k, reachedinterview, CAST(submitteddatekey / 100 AS INTEGER) % 100 AS m,
                 CASE WHEN CAST(submitteddatekey / 100 AS INTEGER) % 100 >= 4 THEN CAST(submitteddatekey / 10000 AS INTEGER)
                      ELSE CAST(submitteddatekey / 10000 AS INTEGER) - 1 END AS fy
          FROM fact_application)
)
SELECT CAST(3 - (grouping(fiscal_year) + grouping(fiscal_quarter) + grouping(fiscal_period)) AS INTEGER) AS level,
       fiscal_year, fiscal_quarter, fiscal_period, count(*) AS cvs_sent, sum(reachedinterview) AS reached_interview,
       sum(reachedinterview) / count(*) AS cv_to_interview_pct
FROM l GROUP BY ROLLUP (fiscal_year, fiscal_quarter, fiscal_period)
