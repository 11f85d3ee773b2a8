-- uses: fact_fee_transaction, fact_placement, fact_target
WITH f AS (SELECT sum(netamountgbp) AS income FROM fact_fee_transaction),
p AS (SELECT count(*) AS n, sum(isfalloff) AS fo FROM fact_placement),
t AS (SELECT sum(targetnfigbp) AS target FROM fact_target)
SELECT f.income, CASE WHEN t.target = 0 THEN NULL ELSE f.income / t.target END AS income_vs_target_pct,
       CASE WHEN p.n = 0 THEN NULL ELSE p.fo / p.n END AS fall_off_rate
FROM f, p, t
