-- uses: fact_application, fact_placement, fact_fee_transaction, fact_target
WITH r AS (
    SELECT consultantkey, submitteddatekey AS k, 1 AS cv, reachedinterview AS iv, NULL::INTEGER AS plc,
           NULL::DECIMAL(18, 2) AS inc, NULL::DECIMAL(18, 2) AS tgt FROM fact_application
    UNION ALL SELECT consultantkey, placeddatekey, NULL, NULL, 1, NULL, NULL FROM fact_placement
    UNION ALL SELECT consultantkey, documentdatekey, NULL, NULL, NULL, netamountgbp, NULL FROM fact_fee_transaction
    UNION ALL SELECT consultantkey, datekey, NULL, NULL, NULL, NULL, targetnfigbp FROM fact_target
)
SELECT consultantkey, make_date(CAST(k // 10000 AS INTEGER), CAST((k // 100) % 100 AS INTEGER), 1) AS month_start,
       sum(cv) AS cvs_sent, sum(iv) AS reached_interview, sum(plc) AS placements, sum(inc) AS income, sum(tgt) AS target
FROM r WHERE k > 0 GROUP BY 1, 2
HAVING sum(cv) IS NOT NULL OR sum(iv) IS NOT NULL OR sum(plc) IS NOT NULL OR sum(inc) IS NOT NULL OR sum(tgt) IS NOT NULL
