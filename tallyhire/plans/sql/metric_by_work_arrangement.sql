-- uses: fact_application
WITH v AS (SELECT joborder_id AS k, work_arrangement FROM crm_job_orders UNION ALL SELECT -1, 'Unknown')
SELECT v.work_arrangement, 'CVs Sent' AS metric_name, count(*) AS value, 1.0 AS pct_of_cvs
FROM fact_application a LEFT JOIN v ON v.k = a.vacancykey GROUP BY 1
