-- uses: fact_fee_transaction, stage_transactions
WITH f AS (SELECT document_currency AS c, count(*) AS n, sum(netamountlocal) AS t FROM fact_fee_transaction GROUP BY 1),
l AS (SELECT currency_code AS c, count(*) AS n, sum(net_amount_local) AS t FROM stage_transactions GROUP BY 1)
SELECT COALESCE(f.c, l.c) AS currency_code, f.n AS fact_count, l.n AS ledger_count, f.t AS fact_total, l.t AS ledger_total
FROM f FULL JOIN l ON f.c IS NOT DISTINCT FROM l.c
WHERE f.n IS DISTINCT FROM l.n OR f.t IS DISTINCT FROM l.t
