-- Typed placements with survivor candidate ids (one hop).
SELECT f.placement_ref, f.joborder_id, COALESCE(c.merged_into_id, f.candidate_id) AS candidate_id,
       f.candidate_id AS source_candidate_id, f.consultant_user_id, f.booking_office,
       strptime(f.date_placed, '%d/%m/%Y')::DATE AS placed_date, strptime(f.start_date, '%d/%m/%Y')::DATE AS start_date,
       strptime(f.leave_date, '%d/%m/%Y')::DATE AS leave_date, CAST(f.salary AS DECIMAL(18, 2)) AS salary,
       CAST(f.fee_pct AS DECIMAL(5, 2)) AS fee_pct, f.currency AS currency_code
FROM fin_placements f LEFT JOIN crm_candidates c ON c.candidate_id = f.candidate_id
