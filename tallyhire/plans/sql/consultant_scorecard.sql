-- uses: fact_fee_transaction, fact_target, fact_placement
WITH people AS (
    SELECT user_id AS k, first_name || ' ' || last_name AS consultant_name, team FROM crm_users
    UNION ALL SELECT -1, 'Unknown', 'Unknown'
), rows AS (
    SELECT consultantkey AS k, netamountgbp AS income, NULL::DECIMAL(18, 2) AS target, NULL::INTEGER AS plc, NULL::INTEGER AS fo, 0 AS src
    FROM fact_fee_transaction
    UNION ALL SELECT consultantkey, NULL, targetnfigbp, NULL, NULL, 1 FROM fact_target
    UNION ALL SELECT consultantkey, NULL, NULL, 1, isfalloff, 2 FROM fact_placement
), agg AS (
    SELECT p.consultant_name, p.team, sum(r.income) AS income, sum(r.target) AS target_income,
           sum(r.plc) AS placements, sum(r.fo) AS fall_offs
    FROM rows r LEFT JOIN people p ON p.k = r.k
    GROUP BY p.consultant_name, p.team
)
SELECT consultant_name, team, income, target_income,
       CASE WHEN target_income = 0 THEN NULL ELSE income / target_income END AS income_vs_target_pct,
       placements, CASE WHEN placements = 0 THEN NULL ELSE fall_offs / placements END AS fall_off_rate
FROM agg
WHERE income IS NOT NULL OR target_income IS NOT NULL OR placements IS NOT NULL OR fall_offs IS NOT NULL
