-- Title band by tenure as of 2026-10-31; managers apart.
WITH u AS (
    SELECT user_id,
           date_diff('day', CAST(date_created AS DATE), COALESCE(CAST(date_left AS DATE), DATE '2026-10-31')) / 365.0 AS y,
           EXISTS (SELECT 1 FROM crm_users r WHERE r.manager_user_id = crm_users.user_id) AS mgr
    FROM crm_users
)
SELECT user_id, y AS tenure_years,
       CASE WHEN mgr THEN 'Team Manager' WHEN y < 1 THEN 'Associate Consultant' WHEN y < 3 THEN 'Consultant'
            WHEN y < 5 THEN 'Senior Consultant' ELSE 'Principal Consultant' END AS band
FROM u
