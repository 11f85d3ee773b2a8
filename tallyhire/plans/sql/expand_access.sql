WITH teams AS (
    SELECT DISTINCT team, office FROM crm_users WHERE team IS NOT NULL UNION ALL SELECT 'Unknown', NULL
), places AS (
    SELECT team, office, region FROM teams LEFT JOIN ref_offices ON office_name = office
)
SELECT lower(user_email) AS email, team, min(scope) AS scope
FROM sec_access_grants JOIN places ON scope = 'firm' OR (scope = 'region' AND region = scope_value)
     OR (scope = 'office' AND office = scope_value) OR (scope = 'team' AND team = scope_value)
GROUP BY ALL
