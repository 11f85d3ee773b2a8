-- uses: fact_fee_transaction, fact_target
WITH ind AS (
    SELECT code AS k, group_name AS industry FROM ref_codes WHERE list_name = 'industry' UNION ALL SELECT -1, 'Unknown'
), total AS (SELECT sum(targetnfigbp) AS t FROM fact_target)
SELECT i.industry, sum(f.netamountgbp) AS income, (SELECT t FROM total) AS target_income,
       sum(f.netamountgbp) / (SELECT t FROM total) AS income_vs_target_pct
FROM fact_fee_transaction f LEFT JOIN ind i ON i.k = f.industrykey
GROUP BY 1
