-- Every vacancy is compared with every day on which one of its arrangement was filled.
WITH RECURSIVE placed AS (
    SELECT joborder_id, min(strptime(date_placed, '%d/%m/%Y')::DATE) AS d FROM fin_placements
    WHERE strptime(date_placed, '%d/%m/%Y') <= DATE '2026-10-31' GROUP BY 1
), jobs AS (
    SELECT work_arrangement, d IS NOT NULL AS filled, greatest(date_diff('day', date_created::DATE, coalesce(d, DATE '2026-10-31')), 0) AS days
    FROM crm_job_orders LEFT JOIN placed USING (joborder_id) WHERE date_created::DATE <= DATE '2026-10-31'
), counts AS (
    SELECT e.work_arrangement, e.days, count(*) AS at_risk, count(*) FILTER (j.filled AND j.days = e.days) AS filled
    FROM (SELECT DISTINCT work_arrangement, days FROM jobs WHERE filled) e
    JOIN jobs j ON j.work_arrangement = e.work_arrangement AND j.days >= e.days GROUP BY ALL
), steps AS (
    SELECT *, row_number() OVER (PARTITION BY work_arrangement ORDER BY days) AS k FROM counts
), curve AS (
    SELECT *, 1 - filled::DOUBLE / at_risk AS unfilled_share FROM steps WHERE k = 1
    UNION ALL
    SELECT s.*, c.unfilled_share * (1 - s.filled::DOUBLE / s.at_risk) FROM steps s JOIN curve c ON s.work_arrangement = c.work_arrangement AND s.k = c.k + 1
)
SELECT work_arrangement, days, at_risk, filled, unfilled_share FROM curve
