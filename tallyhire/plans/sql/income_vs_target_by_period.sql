-- uses: fact_fee_transaction, fact_target
WITH labelled AS (
    SELECT k, v, kind,
           CASE WHEN k = -1 THEN 'Unknown' ELSE
             'FY' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') || '/' || lpad(CAST((fy + 1) % 100 AS VARCHAR), 2, '0') END AS fiscal_year,
           CASE WHEN k = -1 THEN 'Unknown' ELSE 'P' || lpad(CAST((m + 8) % 12 + 1 AS VARCHAR), 2, '0') END AS fiscal_period
    FROM (
        SELECT k, v, kind, CAST(k / 10000 AS INTEGER) AS yr, CAST(k / 100 AS INTEGER) % 100 AS m,
               CASE WHEN CAST(k / 100 AS INTEGER) % 100 >= 4 THEN CAST(k / 10000 AS INTEGER) ELSE CAST(k / 10000 AS INTEGER) - 1 END AS fy
        FROM (
            SELECT documentdatekey AS k, netamountgbp AS v, 'income' AS kind FROM fact_fee_transaction
            UNION ALL SELECT datekey, targetnfigbp, 'target' FROM fact_target
        )
    )
), agg AS (
    SELECT fiscal_year, fiscal_period,
           sum(v) FILTER (WHERE kind = 'income') AS income, sum(v) FILTER (WHERE kind = 'target') AS target_income,
           count(*) FILTER (WHERE kind = 'income') AS n_income, count(*) FILTER (WHERE kind = 'target') AS n_target
    FROM labelled GROUP BY 1, 2
)
SELECT fiscal_year, fiscal_period, income, target_income,
       CASE WHEN target_income = 0 THEN NULL ELSE income / target_income END AS income_vs_target_pct
FROM agg
WHERE income IS NOT NULL OR target_income IS NOT NULL
