-- uses: fact_placement
WITH people AS (SELECT user_id AS k, team FROM crm_users UNION ALL SELECT -1, 'Unknown')
SELECT u.team AS group_value, count(*) AS placements, sum(p.isfalloff) AS fall_offs,
       sum(p.isfalloff) / count(*) AS fall_off_rate
FROM fact_placement p LEFT JOIN people u ON u.k = p.consultantkey
WHERE p.startdatekey IS NOT NULL
  AND strptime(CAST(p.startdatekey AS VARCHAR), '%Y%m%d')::DATE <= DATE '2026-10-31' - INTERVAL 105 DAY
GROUP BY 1
