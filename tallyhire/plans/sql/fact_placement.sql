-- One row per placement: keys, GBP money at the placed month's rate, fall-off, days to fill.
WITH valid AS (
    SELECT content::JSON AS j FROM api_payloads WHERE filename LIKE 'fx/%' AND json_valid(content)
), days AS (SELECT j, unnest(json_keys(j, '$.rates')) AS d FROM valid),
pairs AS (SELECT d, (j -> 'rates') -> d AS r FROM days),
cells AS (SELECT d, r, unnest(json_keys(r)) AS c FROM pairs),
daily AS (SELECT CAST(d AS DATE) AS dd, c, avg(CAST(r ->> c AS DOUBLE)) AS rate FROM cells GROUP BY 1, 2),
monthly AS (SELECT date_trunc('month', dd) AS m, c, avg(rate) AS rate FROM daily GROUP BY 1, 2),
fx AS (SELECT m, c, rate FROM monthly UNION ALL SELECT DISTINCT m, 'GBP', 1.0 FROM monthly),
merges AS (SELECT candidate_id, merged_into_id FROM crm_candidates WHERE merged_into_id IS NOT NULL),
p AS (
    SELECT f.placement_ref, f.joborder_id, COALESCE(m.merged_into_id, f.candidate_id) AS candidate_id,
           f.consultant_user_id, f.booking_office,
           strptime(f.date_placed, '%d/%m/%Y')::DATE AS placed, strptime(f.start_date, '%d/%m/%Y')::DATE AS started,
           strptime(f.leave_date, '%d/%m/%Y')::DATE AS left_on,
           CAST(f.salary AS DECIMAL(18, 2)) AS salary, CAST(f.fee_pct AS DECIMAL(5, 2)) AS fee_pct, f.currency
    FROM fin_placements f LEFT JOIN merges m ON m.candidate_id = f.candidate_id
),
log AS (SELECT DISTINCT * FROM crm_status_history),
offers AS (
    SELECT COALESCE(m.merged_into_id, l.candidate_id) AS candidate_id, l.joborder_id, min(l.date) AS first_offer
    FROM log l LEFT JOIN merges m ON m.candidate_id = l.candidate_id WHERE l.status_to = 600 GROUP BY 1, 2
),
ind AS (SELECT name, min(code) AS code FROM ref_codes WHERE list_name = 'industry' GROUP BY name),
dis AS (SELECT name, min(code) AS code FROM ref_codes WHERE list_name = 'discipline' GROUP BY name),
off AS (SELECT office_name, CAST(row_number() OVER (ORDER BY office_name) AS INTEGER) AS officekey FROM ref_offices)
SELECT p.placement_ref, p.candidate_id, p.joborder_id,
       COALESCE(j.joborder_id, -1) AS vacancykey, COALESCE(j.company_id, -1) AS clientkey,
       CASE WHEN j.joborder_id IS NULL THEN -1 ELSE COALESCE(i.code, -1) END AS industrykey,
       CASE WHEN j.joborder_id IS NULL THEN -1 ELSE COALESCE(d.code, -1) END AS disciplinekey,
       COALESCE(u.user_id, -1) AS consultantkey, COALESCE(o.officekey, -1) AS officekey,
       COALESCE(CAST(strftime(p.placed, '%Y%m%d') AS INTEGER), -1) AS placeddatekey,
       CAST(strftime(p.started, '%Y%m%d') AS INTEGER) AS startdatekey,
       CAST(strftime(p.left_on, '%Y%m%d') AS INTEGER) AS leavedatekey,
       p.currency AS placement_currency, p.salary AS salarylocal, p.fee_pct AS feepct,
       ROUND(p.salary * p.fee_pct / 100, 2) AS bookedfeelocal,
       ROUND(CAST(p.salary AS DOUBLE) / fx.rate, 2) AS salarygbp,
       ROUND(CAST(p.salary * p.fee_pct / 100 AS DOUBLE) / fx.rate, 2) AS bookedfeegbp,
       CAST(p.left_on IS NOT NULL AS INTEGER) AS isfalloff,
       CAST(trunc(date_diff('day', p.started, p.left_on) / 7) + 1 AS INTEGER) AS weeksworked,
       CAST(date_diff('day', CAST(j.date_created AS DATE), CAST(ofr.first_offer AS DATE)) AS INTEGER) AS daystofill,
       CASE ca.can_relocate WHEN '1' THEN TRUE WHEN '0' THEN FALSE END AS can_relocate
FROM p
LEFT JOIN crm_job_orders j ON j.joborder_id = p.joborder_id
LEFT JOIN crm_companies co ON co.company_id = j.company_id
LEFT JOIN ind i ON i.name = co.sub_sector
LEFT JOIN dis d ON d.name = j.discipline
LEFT JOIN crm_users u ON u.user_id = p.consultant_user_id
LEFT JOIN off o ON o.office_name = p.booking_office
LEFT JOIN fx ON fx.c = p.currency AND fx.m = date_trunc('month', p.placed)
LEFT JOIN offers ofr ON ofr.candidate_id = p.candidate_id AND ofr.joborder_id = p.joborder_id
LEFT JOIN crm_candidates ca ON ca.candidate_id = p.candidate_id AND ca.merged_into_id IS NULL
