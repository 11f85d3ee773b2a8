-- Staff at each month end (January 2023 to October 2026) and leavers per month.
WITH months AS (
    SELECT CAST(m AS DATE) AS m FROM range(DATE '2023-01-01', DATE '2026-11-01', INTERVAL 1 MONTH) t(m)
), u AS (SELECT CAST(date_created AS DATE) AS s, CAST(date_left AS DATE) AS l FROM crm_users)
SELECT last_day(m) AS month_end,
       (SELECT count(*) FROM u WHERE s <= last_day(m) AND (l IS NULL OR l > last_day(m))) AS headcount,
       (SELECT count(*) FROM u WHERE l >= m AND l <= last_day(m)) AS leavers
FROM months
