-- One row per finance document at its own month's rate, attributed to the placement's first invoice date.
WITH valid AS (
    SELECT content::JSON AS j FROM api_payloads WHERE filename LIKE 'fx/%' AND json_valid(content)
), days AS (SELECT j, unnest(json_keys(j, '$.rates')) AS d FROM valid),
pairs AS (SELECT d, (j -> 'rates') -> d AS r FROM days),
cells AS (SELECT d, r, unnest(json_keys(r)) AS c FROM pairs),
daily AS (SELECT CAST(d AS DATE) AS dd, c, avg(CAST(r ->> c AS DOUBLE)) AS rate FROM cells GROUP BY 1, 2),
monthly AS (SELECT date_trunc('month', dd) AS m, c, avg(rate) AS rate FROM daily GROUP BY 1, 2),
fx AS (SELECT m, c, rate FROM monthly UNION ALL SELECT DISTINCT m, 'GBP', 1.0 FROM monthly),
docs AS (
    SELECT doc_no, doc_type, placement_ref, strptime(doc_date, '%d/%m/%Y')::DATE AS doc_date,
           CASE WHEN doc_type = 'CRN' THEN -CAST(net_amount AS DECIMAL(18, 2)) ELSE CAST(net_amount AS DECIMAL(18, 2)) END AS amt,
           currency
    FROM fin_documents
),
first_inv AS (SELECT placement_ref, min(doc_date) AS first_inv FROM docs WHERE doc_type = 'INV' GROUP BY 1),
merges AS (SELECT candidate_id, merged_into_id FROM crm_candidates WHERE merged_into_id IS NOT NULL),
ind AS (SELECT name, min(code) AS code FROM ref_codes WHERE list_name = 'industry' GROUP BY name),
dis AS (SELECT name, min(code) AS code FROM ref_codes WHERE list_name = 'discipline' GROUP BY name),
off AS (SELECT office_name, CAST(row_number() OVER (ORDER BY office_name) AS INTEGER) AS officekey FROM ref_offices),
pk AS (
    SELECT f.placement_ref, COALESCE(m.merged_into_id, f.candidate_id) AS candidate_id, f.joborder_id,
           COALESCE(j.joborder_id, -1) AS vacancykey, COALESCE(j.company_id, -1) AS clientkey,
           CASE WHEN j.joborder_id IS NULL THEN -1 ELSE COALESCE(i.code, -1) END AS industrykey,
           CASE WHEN j.joborder_id IS NULL THEN -1 ELSE COALESCE(d.code, -1) END AS disciplinekey,
           COALESCE(u.user_id, -1) AS consultantkey, COALESCE(o.officekey, -1) AS officekey
    FROM fin_placements f
    LEFT JOIN merges m ON m.candidate_id = f.candidate_id
    LEFT JOIN crm_job_orders j ON j.joborder_id = f.joborder_id
    LEFT JOIN crm_companies co ON co.company_id = j.company_id
    LEFT JOIN ind i ON i.name = co.sub_sector
    LEFT JOIN dis d ON d.name = j.discipline
    LEFT JOIN crm_users u ON u.user_id = f.consultant_user_id
    LEFT JOIN off o ON o.office_name = f.booking_office
)
SELECT d.doc_no AS document_no, d.doc_type AS document_type, d.placement_ref, pk.candidate_id, pk.joborder_id,
       COALESCE(pk.vacancykey, -1) AS vacancykey, COALESCE(pk.clientkey, -1) AS clientkey,
       COALESCE(pk.industrykey, -1) AS industrykey, COALESCE(pk.disciplinekey, -1) AS disciplinekey,
       COALESCE(pk.consultantkey, -1) AS consultantkey, COALESCE(pk.officekey, -1) AS officekey,
       CAST(strftime(d.doc_date, '%Y%m%d') AS INTEGER) AS documentdatekey,
       COALESCE(CAST(strftime(fi.first_inv, '%Y%m%d') AS INTEGER), -1) AS originalinvoicedatekey,
       d.currency AS document_currency, d.amt AS netamountlocal,
       ROUND(CAST(d.amt AS DOUBLE) / fx.rate, 2) AS netamountgbp
FROM docs d
LEFT JOIN pk ON pk.placement_ref = d.placement_ref
LEFT JOIN first_inv fi ON fi.placement_ref = d.placement_ref
LEFT JOIN fx ON fx.c = d.currency AND fx.m = date_trunc('month', d.doc_date)
