-- uses: fact_placement
WITH people AS (SELECT user_id AS k, team FROM crm_users UNION ALL SELECT -1, 'Unknown')
SELECT p.team, avg(f.daystofill) AS avg_days_to_fill, count(*) AS placements
FROM fact_placement f LEFT JOIN people p ON p.k = f.consultantkey
GROUP BY 1
