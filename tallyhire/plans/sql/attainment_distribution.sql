-- uses: fact_target, fact_fee_transaction
WITH fy_t AS (
    SELECT consultantkey, CASE WHEN (datekey // 100) % 100 >= 4 THEN datekey // 10000 ELSE datekey // 10000 - 1 END AS fy,
           sum(targetnfigbp) AS target
    FROM fact_target WHERE datekey > 0 GROUP BY 1, 2
), fy_i AS (
    SELECT consultantkey, CASE WHEN (originalinvoicedatekey // 100) % 100 >= 4 THEN originalinvoicedatekey // 10000
                               ELSE originalinvoicedatekey // 10000 - 1 END AS fy,
           sum(netamountgbp) AS income
    FROM fact_fee_transaction WHERE originalinvoicedatekey > 0 GROUP BY 1, 2
), years AS (
    SELECT t.consultantkey, t.fy, CAST(COALESCE(i.income, 0) AS DOUBLE) / CAST(t.target AS DOUBLE) AS ratio,
           COALESCE(date_diff('day', CAST(u.date_created AS DATE), make_date(CAST(t.fy AS BIGINT), 4, 1)) >= 450
                    AND (u.date_left IS NULL OR CAST(u.date_left AS DATE) > make_date(CAST(t.fy + 1 AS BIGINT), 3, 31)), FALSE)
               AS settled
    FROM fy_t t LEFT JOIN fy_i i ON i.consultantkey = t.consultantkey AND i.fy = t.fy
    LEFT JOIN crm_users u ON u.user_id = t.consultantkey
    WHERE t.fy IN (2023, 2024, 2025) AND t.target > 20000
), pops AS (
    SELECT 'all' AS population, ratio FROM years UNION ALL SELECT 'settled', ratio FROM years WHERE settled
), ranked AS (
    SELECT population, ratio, row_number() OVER (PARTITION BY population ORDER BY ratio) - 1 AS pos,
           count(*) OVER (PARTITION BY population) AS n
    FROM pops
)
SELECT population, max(n) AS n, max(CASE WHEN pos = floor(0.1 * (n - 1)) THEN ratio END) AS p10,
       max(CASE WHEN pos = floor(0.5 * (n - 1)) THEN ratio END) AS median,
       max(CASE WHEN pos = floor(0.9 * (n - 1)) THEN ratio END) AS p90,
       avg(CAST(ratio BETWEEN 0.85 AND 1.10 AS DOUBLE)) AS share_within
FROM ranked GROUP BY 1
