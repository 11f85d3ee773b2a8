-- Distinct status changes; merged duplicate candidates moved one hop to their survivor.
WITH log AS (SELECT DISTINCT * FROM crm_status_history)
SELECT l.candidate_joborder_status_history_id AS status_history_id,
       COALESCE(c.merged_into_id, l.candidate_id) AS candidate_id,
       l.candidate_id AS source_candidate_id,
       l.joborder_id, l.date AS event_at, l.status_from AS status_from_code, l.status_to AS status_to_code
FROM log l LEFT JOIN crm_candidates c ON c.candidate_id = l.candidate_id
