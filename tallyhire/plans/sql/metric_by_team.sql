-- uses: fact_application
WITH people AS (
    SELECT user_id AS k, office AS consultant_office, team, first_name || ' ' || last_name AS consultant_name
    FROM crm_users
    UNION ALL SELECT -1, 'Unknown', 'Unknown', 'Unknown'
)
SELECT p.consultant_office, p.team, p.consultant_name, 'CVs Sent' AS metric_name, count(*) AS value,
       count(*) / count(*) AS pct_of_cvs
FROM fact_application a LEFT JOIN people p ON p.k = a.consultantkey
GROUP BY 1, 2, 3
