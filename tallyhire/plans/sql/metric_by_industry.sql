-- uses: fact_application
WITH i AS (SELECT code AS k, group_name AS industry, name AS sub_sector FROM ref_codes WHERE list_name = 'industry'
           UNION ALL SELECT -1, 'Unknown', 'Unknown')
SELECT i.industry, i.sub_sector, 'CVs Sent' AS metric_name, count(*) AS value, 1.0 AS pct_of_cvs
FROM fact_application a LEFT JOIN i ON i.k = a.industrykey GROUP BY 1, 2
