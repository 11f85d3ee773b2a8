-- uses: fact_fee_transaction, fact_target
WITH i AS (SELECT sum(netamountgbp) AS income FROM fact_fee_transaction WHERE documentdatekey BETWEEN 20250401 AND 20260331),
t AS (SELECT sum(targetnfigbp) AS target_income FROM fact_target WHERE datekey BETWEEN 20250401 AND 20260331)
SELECT i.income, t.target_income,
       CASE WHEN t.target_income = 0 THEN NULL ELSE i.income / t.target_income END AS income_vs_target_pct
FROM i, t
