-- Duplicates merged into a record that is missing or itself merged.
SELECT c.candidate_id, c.merged_into_id
FROM crm_candidates c
WHERE c.merged_into_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crm_candidates s WHERE s.candidate_id = c.merged_into_id AND s.merged_into_id IS NULL)
