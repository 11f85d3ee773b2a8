-- uses: fact_placement
WITH eligible AS (
    SELECT u.user_id, CAST(u.date_created AS DATE) AS s, CAST(u.date_left AS DATE) AS l
    FROM crm_users u WHERE NOT EXISTS (SELECT 1 FROM crm_users r WHERE r.manager_user_id = u.user_id)
), yrs AS (
    SELECT sum(greatest(0, date_diff('day', greatest(s + INTERVAL 365 DAY, DATE '2023-01-02'),
                                     least(COALESCE(l, DATE '2026-10-31'), DATE '2026-10-31')))) / 365.0 AS y
    FROM eligible
), plc AS (
    SELECT count(*) AS n FROM fact_placement p JOIN eligible e ON e.user_id = p.consultantkey
    WHERE p.placeddatekey > 0
      AND date_diff('day', e.s, strptime(CAST(p.placeddatekey AS VARCHAR), '%Y%m%d')::DATE) >= 365
      AND strptime(CAST(p.placeddatekey AS VARCHAR), '%Y%m%d')::DATE <= DATE '2026-10-31'
)
SELECT plc.n AS settled_placements, COALESCE(yrs.y, 0) AS settled_years,
       CASE WHEN COALESCE(yrs.y, 0) = 0 THEN NULL ELSE plc.n / yrs.y END AS placements_per_settled_year
FROM plc, yrs
