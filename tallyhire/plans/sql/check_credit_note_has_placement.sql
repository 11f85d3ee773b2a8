-- Finance documents whose placement reference finance does not know.
SELECT doc_no AS document_no, doc_type AS document_type, placement_ref FROM fin_documents d
WHERE NOT EXISTS (SELECT 1 FROM fin_placements p WHERE p.placement_ref = d.placement_ref)
