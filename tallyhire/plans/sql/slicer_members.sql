-- uses: fact_application
WITH people AS (
    SELECT user_id AS k, team, first_name || ' ' || last_name AS consultant_name FROM crm_users
    UNION ALL SELECT -1, 'Unknown', 'Unknown'
)
SELECT p.team, p.consultant_name, count(*) AS cvs_sent
FROM fact_application a LEFT JOIN people p ON p.k = a.consultantkey
GROUP BY 1, 2
