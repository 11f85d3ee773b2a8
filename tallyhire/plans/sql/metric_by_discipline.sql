-- uses: fact_application
WITH d AS (SELECT code AS k, name AS discipline FROM ref_codes WHERE list_name = 'discipline' UNION ALL SELECT -1, 'Unknown')
SELECT d.discipline, 'CVs Sent' AS metric_name, count(*) AS value, 1.0 AS pct_of_cvs
FROM fact_application a LEFT JOIN d ON d.k = a.disciplinekey
GROUP BY 1
