-- uses: stage_status_history
SELECT status_history_id, status_to_code FROM stage_status_history
WHERE status_to_code NOT IN (SELECT code FROM ref_codes WHERE list_name = 'status')
