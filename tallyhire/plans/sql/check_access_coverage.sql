-- Teams (Unknown included) missing from the access list of CRM user 1.
WITH teams AS (SELECT DISTINCT team FROM crm_users WHERE team IS NOT NULL UNION SELECT 'Unknown'),
who AS (SELECT lower(email) AS e FROM crm_users WHERE user_id = 1)
SELECT team FROM teams
WHERE team NOT IN (SELECT s.team FROM sec_team_access s WHERE lower(s.user_email) IN (SELECT e FROM who))
