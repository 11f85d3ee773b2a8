-- The access list with lower-cased emails, repeats kept.
SELECT lower(user_email) AS email, team, role_description FROM sec_team_access
