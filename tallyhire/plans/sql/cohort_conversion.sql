-- Funnel step rates per fiscal year (from 1 April) of CV submission.
WITH log AS (SELECT DISTINCT * FROM crm_status_history),
ev AS (
    SELECT COALESCE(c.merged_into_id, l.candidate_id) AS candidate_id, l.joborder_id, l.date AS event_at,
           l.status_to AS code
    FROM log l LEFT JOIN crm_candidates c ON c.candidate_id = l.candidate_id
),
apps AS (
    SELECT min(event_at) FILTER (WHERE code = 400) AS sub, max(CAST(code = 500 AS INTEGER)) AS iv,
           max(CAST(code = 600 AS INTEGER)) AS offr, max(CAST(code = 800 AS INTEGER)) AS plc
    FROM ev GROUP BY candidate_id, joborder_id
),
fy AS (
    SELECT CASE WHEN month(sub) >= 4 THEN year(sub) ELSE year(sub) - 1 END AS y, iv, offr, plc
    FROM apps WHERE sub IS NOT NULL
)
SELECT 'FY' || lpad(CAST(y % 100 AS VARCHAR), 2, '0') || '/' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS fiscal_year,
       count(*) AS cvs_sent,
       sum(iv) / count(*) AS cv_to_interview,
       CASE WHEN sum(iv) = 0 THEN NULL ELSE sum(offr) / sum(iv) END AS interview_to_offer,
       CASE WHEN sum(offr) = 0 THEN NULL ELSE sum(plc) / sum(offr) END AS offer_to_placed
FROM fy GROUP BY y
