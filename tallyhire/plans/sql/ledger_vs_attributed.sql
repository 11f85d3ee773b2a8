-- uses: fact_fee_transaction
WITH r AS (
    SELECT documentdatekey AS k, netamountgbp AS v, 'ledger' AS kind FROM fact_fee_transaction
    UNION ALL SELECT originalinvoicedatekey, netamountgbp, 'attributed' FROM fact_fee_transaction
), l AS (
    SELECT CASE WHEN k = -1 THEN 'Unknown' ELSE
             'FY' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') || '/' || lpad(CAST((fy + 1) % 100 AS VARCHAR), 2, '0') END AS fiscal_year,
           v, kind
    FROM (SELECT k, v, kind, CASE WHEN CAST(k / 100 AS INTEGER) % 100 >= 4 THEN CAST(k / 10000 AS INTEGER)
                                  ELSE CAST(k / 10000 AS INTEGER) - 1 END AS fy FROM r)
)
SELECT fiscal_year, sum(v) FILTER (WHERE kind = 'ledger') AS ledger_income,
       sum(v) FILTER (WHERE kind = 'attributed') AS attributed_income
FROM l GROUP BY 1
HAVING sum(v) FILTER (WHERE kind = 'ledger') IS NOT NULL OR sum(v) FILTER (WHERE kind = 'attributed') IS NOT NULL
