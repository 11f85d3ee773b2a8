-- uses: fact_application, fact_placement, fact_fee_transaction, expected_rebate
WITH placed AS (SELECT candidate_id, joborder_id FROM fact_application WHERE isplaced = 1),
p AS (
    SELECT *, strptime(CAST(startdatekey AS VARCHAR), '%Y%m%d')::DATE AS starts,
           strptime(CAST(leavedatekey AS VARCHAR), '%Y%m%d')::DATE AS leaves,
           (SELECT sum(netamountlocal) FROM fact_fee_transaction t WHERE t.placement_ref = x.placement_ref AND document_type = 'INV') AS invoiced
    FROM fact_placement x
), kinds AS (SELECT DISTINCT placement_ref, document_type FROM fact_fee_transaction)
SELECT 'not_in_finance' AS issue, candidate_id, joborder_id, NULL::VARCHAR AS placement_ref, NULL::DECIMAL(28,2) AS amount_local
FROM placed WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.candidate_id = placed.candidate_id AND p.joborder_id = placed.joborder_id)
UNION ALL
SELECT 'not_in_crm', candidate_id, joborder_id, placement_ref, NULL FROM p
WHERE NOT EXISTS (SELECT 1 FROM placed WHERE p.candidate_id = placed.candidate_id AND p.joborder_id = placed.joborder_id)
UNION ALL
SELECT 'not_invoiced', candidate_id, joborder_id, placement_ref, bookedfeelocal FROM p
WHERE starts + 7 <= DATE '2026-10-31' AND (placement_ref, 'INV') NOT IN (SELECT (placement_ref, document_type) FROM kinds)
UNION ALL
SELECT 'wrong_invoice', candidate_id, joborder_id, placement_ref, bookedfeelocal - invoiced FROM p
WHERE abs(bookedfeelocal - invoiced) > 0.01
UNION ALL
SELECT 'not_credited', candidate_id, joborder_id, p.placement_ref, -round(bookedfeelocal * rebate_pct / 100, 2)
FROM p JOIN expected_rebate e ON e.placement_ref = p.placement_ref AND rebate_pct > 0
WHERE leaves + 21 <= DATE '2026-10-31' AND (p.placement_ref, 'CRN') NOT IN (SELECT (placement_ref, document_type) FROM kinds)
