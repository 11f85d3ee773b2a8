-- Real candidates only.
SELECT candidate_id, CASE can_relocate WHEN '1' THEN TRUE WHEN '0' THEN FALSE END AS can_relocate,
       date_created AS created_at
FROM crm_candidates WHERE merged_into_id IS NULL
