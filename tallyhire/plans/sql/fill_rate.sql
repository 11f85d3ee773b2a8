-- Share of vacancies at least 120 days old (as of 2026-10-31) with a placement.
WITH mature AS (
    SELECT joborder_id FROM crm_job_orders WHERE CAST(date_created AS DATE) <= DATE '2026-10-31' - INTERVAL 120 DAY
), flagged AS (
    SELECT m.joborder_id, EXISTS (SELECT 1 FROM fin_placements p WHERE p.joborder_id = m.joborder_id) AS filled
    FROM mature m
)
SELECT count(*) AS mature_vacancies, sum(CAST(filled AS INTEGER)) AS filled,
       sum(CAST(filled AS INTEGER)) / count(*) AS fill_rate
FROM flagged
