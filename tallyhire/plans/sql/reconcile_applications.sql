-- uses: fact_application, stage_status_history
WITH a AS (SELECT count(*) AS fact_rows FROM fact_application),
e AS (SELECT count(*) AS expected_rows FROM (SELECT DISTINCT candidate_id, joborder_id FROM stage_status_history))
SELECT fact_rows, expected_rows FROM a, e WHERE fact_rows <> expected_rows
