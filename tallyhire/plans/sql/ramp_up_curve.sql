-- uses: dim_consultant, fact_placement, fact_fee_transaction
WITH cm AS (
    SELECT consultantkey, m::DATE AS m, datediff('month', start_date, m::DATE) AS tenure_month
    FROM dim_consultant, generate_series(DATE '2023-01-01', DATE '2026-10-01', INTERVAL 1 MONTH) g(m)
    WHERE consultantkey <> -1 AND NOT is_manager AND start_date <= last_day(m::DATE) AND (leave_date IS NULL OR leave_date >= m)
), p AS (
    SELECT consultantkey, placeddatekey // 100 AS ym, count(*) AS n FROM fact_placement GROUP BY ALL
), f AS (
    SELECT consultantkey, documentdatekey // 100 AS ym, sum(netamountgbp) AS v FROM fact_fee_transaction GROUP BY ALL
)
SELECT tenure_month, count(*) AS consultant_months, coalesce(sum(n), 0)::BIGINT AS placements,
       coalesce(sum(v), 0)::DECIMAL(28,2) AS income_gbp, coalesce(sum(n), 0)::DOUBLE / count(*) AS placements_per_month,
       coalesce(sum(v), 0)::DOUBLE / count(*) AS income_per_month
FROM cm LEFT JOIN p ON p.consultantkey = cm.consultantkey AND p.ym = year(m) * 100 + month(m)
        LEFT JOIN f ON f.consultantkey = cm.consultantkey AND f.ym = year(m) * 100 + month(m)
GROUP BY tenure_month
