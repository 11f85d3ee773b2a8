-- Monthly mean of daily rates per currency, plus GBP at 1.0 for each month with any rate.
WITH valid AS (
    SELECT content::JSON AS j FROM api_payloads
    WHERE filename LIKE 'fx/%' AND json_valid(content)
), days AS (
    SELECT j, unnest(json_keys(j, '$.rates')) AS d FROM valid
), pairs AS (
    SELECT d, (j -> 'rates') -> d AS day_rates FROM days
), cells AS (
    SELECT d, day_rates, unnest(json_keys(day_rates)) AS c FROM pairs
), daily AS (
    SELECT CAST(d AS DATE) AS rate_date, c AS currency_code, avg(CAST(day_rates ->> c AS DOUBLE)) AS rate
    FROM cells GROUP BY 1, 2
), monthly AS (
    SELECT CAST(date_trunc('month', rate_date) AS DATE) AS month_start_date, currency_code,
           avg(rate) AS rate_per_gbp, count(*) AS rate_days_used
    FROM daily GROUP BY 1, 2
)
SELECT month_start_date, CAST(year(month_start_date) * 100 + month(month_start_date) AS INTEGER) AS year_month_key,
       currency_code, rate_per_gbp, rate_days_used
FROM monthly
UNION ALL
SELECT DISTINCT month_start_date, CAST(year(month_start_date) * 100 + month(month_start_date) AS INTEGER),
       'GBP', 1.0, CAST(NULL AS BIGINT)
FROM monthly
