-- uses: fact_application, fact_placement, fact_fee_transaction, fact_target, dim_date, dim_consultant, dim_office, dim_industry, dim_client
WITH facts AS (
    SELECT submitteddatekey AS d, consultantkey AS u, officekey AS o, industrykey AS i, clientkey AS c, 1 AS cv, NULL::INT AS pl,
           NULL::DECIMAL(18,2) AS inc, NULL::DECIMAL(18,2) AS tgt FROM fact_application
    UNION ALL SELECT placeddatekey, consultantkey, officekey, industrykey, clientkey, NULL, 1, NULL, NULL FROM fact_placement
    UNION ALL SELECT documentdatekey, consultantkey, officekey, industrykey, clientkey, NULL, NULL, netamountgbp, NULL FROM fact_fee_transaction
    UNION ALL SELECT datekey, consultantkey, officekey, NULL, NULL, NULL, NULL, NULL, targetnfigbp FROM fact_target
), labelled AS (
    SELECT 'calendar' AS h, 4 AS depth, CASE WHEN d = -1 THEN 'Unknown' ELSE CAST(year(x.date) AS VARCHAR) END AS l1,
           CASE WHEN d = -1 THEN 'Unknown' ELSE 'Q' || quarter(x.date) END AS l2,
           CASE WHEN d = -1 THEN 'Unknown' ELSE monthname(x.date) END AS l3,
           CASE WHEN d = -1 THEN 'Unknown' ELSE strftime(x.date, '%Y-%m-%d') END AS l4, cv, pl, inc, tgt
    FROM facts LEFT JOIN dim_date x ON x.datekey = d
    UNION ALL
    SELECT 'team' AS h, 3 AS depth, consultant_office AS l1,
           team AS l2,
           consultant_name AS l3,
           NULL AS l4, cv, pl, inc, tgt
    FROM facts LEFT JOIN dim_consultant x ON x.consultantkey = u
    UNION ALL
    SELECT 'geography' AS h, 3 AS depth, region AS l1,
           office_name AS l2,
           city AS l3,
           NULL AS l4, cv, pl, inc, tgt
    FROM facts LEFT JOIN dim_office x ON x.officekey = o
    UNION ALL
    SELECT 'industry' AS h, 2 AS depth, industry AS l1,
           sub_sector AS l2,
           NULL AS l3,
           NULL AS l4, cv, pl, inc, tgt
    FROM facts LEFT JOIN dim_industry x ON x.industrykey = i WHERE tgt IS NULL AND i IS NOT NULL
    UNION ALL
    SELECT 'client' AS h, 3 AS depth, client_industry AS l1,
           client_sub_sector AS l2,
           client_name AS l3,
           NULL AS l4, cv, pl, inc, tgt
    FROM facts LEFT JOIN dim_client x ON x.clientkey = c WHERE tgt IS NULL AND c IS NOT NULL
), levels AS (
    SELECT h, level, CASE WHEN level >= 1 THEN l1 END AS label_1, CASE WHEN level >= 2 THEN l2 END AS label_2,
           CASE WHEN level >= 3 THEN l3 END AS label_3, CASE WHEN level >= 4 THEN l4 END AS label_4,
           sum(cv)::BIGINT AS cvs_sent, sum(pl)::BIGINT AS placements, sum(inc) AS income,
           sum(tgt) AS own_target
    FROM labelled, generate_series(0, 4) g(level) WHERE level <= depth GROUP BY ALL
), measured AS (
    SELECT *, CASE WHEN h IN ('industry', 'client') THEN (SELECT sum(targetnfigbp) FROM fact_target) ELSE own_target END AS target_income
    FROM levels WHERE coalesce(cvs_sent, placements, income, own_target) IS NOT NULL
)
SELECT h AS hierarchy, level::INT AS level, label_1, label_2, label_3, label_4, cvs_sent, placements, income, target_income,
       CASE WHEN target_income <> 0 THEN income::DOUBLE / target_income::DOUBLE END AS income_vs_target_pct
FROM measured
