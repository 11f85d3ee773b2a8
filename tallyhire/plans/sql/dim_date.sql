-- uses: stage_bank_holidays
WITH days AS (
    SELECT CAST(d AS DATE) AS d FROM range(DATE '2022-04-01', DATE '2028-04-01', INTERVAL 1 DAY) t(d)
), hol AS (
    SELECT holiday_date, min(holiday_name) AS name FROM stage_bank_holidays
    WHERE division = 'england-and-wales' GROUP BY 1
), cal AS (
    SELECT d, h.name, CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END AS fy, (month(d) + 8) % 12 + 1 AS p
    FROM days LEFT JOIN hol h ON h.holiday_date = d
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS datekey, d AS date, CAST(isodow(d) AS INTEGER) AS day_of_week_number,
       isodow(d) >= 6 AS is_weekend, name IS NOT NULL AS is_bank_holiday, name AS bank_holiday_name,
       isodow(d) < 6 AND name IS NULL AS is_working_day, CAST(year(d) AS INTEGER) AS calendar_year,
       CAST(quarter(d) AS INTEGER) AS calendar_quarter_number, CAST(month(d) AS INTEGER) AS month_number,
       CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month_key, CAST(isoyear(d) AS INTEGER) AS iso_year,
       CAST(weekofyear(d) AS INTEGER) AS iso_week_number, CAST(date_trunc('week', d) AS DATE) AS week_start_date,
       CAST(fy AS INTEGER) AS fiscal_year_number,
       'FY' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') || '/' || lpad(CAST((fy + 1) % 100 AS VARCHAR), 2, '0') AS fiscal_year,
       CAST((p - 1) // 3 + 1 AS INTEGER) AS fiscal_quarter_number, CAST(p AS INTEGER) AS fiscal_period_number,
       'P' || lpad(CAST(p AS VARCHAR), 2, '0') AS fiscal_period, CAST(fy * 100 + p AS INTEGER) AS fiscal_year_period_key,
       CAST(date_diff('day', CAST(date_trunc('week', make_date(CAST(fy AS BIGINT), 4, 1)) AS DATE), d) // 7 + 1 AS INTEGER)
           AS fiscal_week_number
FROM cal
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'Unknown', NULL, NULL,
       'Unknown', NULL, NULL
