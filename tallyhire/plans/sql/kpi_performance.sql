-- uses: fact_fee_transaction, fact_placement, fact_application, fact_target
WITH f AS (SELECT sum(netamountgbp) AS income FROM fact_fee_transaction),
p AS (SELECT count(*) AS placements, avg(daystofill) AS avg_days_to_fill FROM fact_placement),
a AS (SELECT count(*) AS apps, sum(reachedinterview) AS iv FROM fact_application),
t AS (SELECT sum(targetnfigbp) AS target_income FROM fact_target)
SELECT f.income, p.placements, CASE WHEN a.apps = 0 THEN NULL ELSE a.iv / a.apps END AS cv_to_interview_pct,
       t.target_income, CASE WHEN t.target_income = 0 THEN NULL ELSE f.income / t.target_income END AS income_vs_target_pct,
       p.avg_days_to_fill
FROM f, p, a, t
