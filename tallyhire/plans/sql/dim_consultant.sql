-- Users with manager name, manager flag and active flag, plus the Unknown member.
SELECT u.user_id AS consultantkey, u.first_name || ' ' || u.last_name AS consultant_name, lower(u.email) AS email,
       u.title, u.team, u.office AS consultant_office, u.manager_user_id AS managerkey,
       m.first_name || ' ' || m.last_name AS manager_name,
       EXISTS (SELECT 1 FROM crm_users r WHERE r.manager_user_id = u.user_id) AS is_manager,
       CAST(u.date_created AS DATE) AS start_date, CAST(u.date_left AS DATE) AS leave_date,
       u.date_left IS NULL AS is_active
FROM crm_users u LEFT JOIN crm_users m ON m.user_id = u.manager_user_id
UNION ALL
SELECT -1, 'Unknown', NULL, 'Unknown', 'Unknown', 'Unknown', NULL, NULL, FALSE, NULL, NULL, FALSE
