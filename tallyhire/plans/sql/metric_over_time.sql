-- uses: fact_application
WITH l AS (
    SELECT CASE WHEN k = -1 THEN 'Unknown' ELSE
             'FY' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') || '/' || lpad(CAST((fy + 1) % 100 AS VARCHAR), 2, '0') END AS fiscal_year,
           CASE WHEN k = -1 THEN NULL ELSE CAST(((m + 8) % 12) // 3 + 1 AS INTEGER) END AS fiscal_quarter_number,
           CASE WHEN k = -1 THEN NULL ELSE CAST((m + 8) % 12 + 1 AS INTEGER) END AS fiscal_period_number
    FROM (SELECT submitteddatekey AS k, CAST(submitteddatekey / 100 AS INTEGER) % 100 AS m,
                 CASE WHEN CAST(submitteddatekey / 100 AS INTEGER) % 100 >= 4 THEN CAST(submitteddatekey / 10000 AS INTEGER)
                      ELSE CAST(submitteddatekey / 10000 AS INTEGER) - 1 END AS fy
          FROM fact_application)
)
SELECT fiscal_year, fiscal_quarter_number, fiscal_period_number, 'CVs Sent' AS metric_name, count(*) AS value,
       1.0 AS pct_of_cvs
FROM l GROUP BY 1, 2, 3
