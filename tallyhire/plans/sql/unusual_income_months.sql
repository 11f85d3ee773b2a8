-- uses: fact_fee_transaction
WITH months AS (SELECT unnest(range(DATE '2023-01-01', DATE '2026-10-02', INTERVAL 1 MONTH))::DATE AS month_start),
sums AS (
    SELECT officekey, make_date(documentdatekey // 10000, documentdatekey // 100 % 100, 1) AS m, sum(netamountgbp::DECIMAL(18, 2))::DOUBLE AS s
    FROM fact_fee_transaction WHERE documentdatekey BETWEEN 20230101 AND 20261031 GROUP BY ALL
),
income AS (
    SELECT o.officekey, month_start, coalesce(s, 0) AS income_gbp
    FROM (SELECT DISTINCT officekey FROM sums) o CROSS JOIN months LEFT JOIN sums ON sums.officekey = o.officekey AND m = month_start
),
levels AS (
    SELECT a.officekey, a.month_start, a.income_gbp, median(b.income_gbp) AS level
    FROM income a JOIN income b ON a.officekey = b.officekey AND abs(date_diff('month', a.month_start, b.month_start)) <= 6 GROUP BY ALL
),
seasons AS (SELECT month(month_start) AS m, median(income_gbp / level) FILTER (level > 0) AS season FROM levels GROUP BY 1),
expected AS (
    SELECT officekey, month_start, income_gbp, round(level * coalesce(season, 1), 2) AS expected_gbp
    FROM levels JOIN seasons ON m = month(month_start)
),
spread AS (SELECT officekey, median(abs(income_gbp - expected_gbp)) AS mad FROM expected GROUP BY 1)
SELECT officekey, month_start, income_gbp, expected_gbp, (income_gbp - expected_gbp) / nullif(1.4826 * mad, 0) AS score,
       coalesce(abs((income_gbp - expected_gbp) / nullif(1.4826 * mad, 0)) > 3.5, false) AS is_unusual
FROM expected JOIN spread USING (officekey)
