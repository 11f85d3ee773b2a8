-- Invoices and credit notes with signed local amounts.
SELECT doc_no AS document_no, doc_type AS document_type, placement_ref,
       strptime(doc_date, '%d/%m/%Y')::DATE AS document_date,
       CASE WHEN doc_type = 'CRN' THEN -CAST(net_amount AS DECIMAL(18, 2)) ELSE CAST(net_amount AS DECIMAL(18, 2)) END
           AS net_amount_local,
       currency AS currency_code
FROM fin_documents
