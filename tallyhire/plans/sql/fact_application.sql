-- One row per application (candidate after one-hop merge, vacancy) with milestones and keys.
WITH log AS (SELECT DISTINCT * FROM crm_status_history),
ev AS (
    SELECT l.candidate_joborder_status_history_id AS id, COALESCE(c.merged_into_id, l.candidate_id) AS candidate_id,
           l.joborder_id, l.date AS event_at, l.status_to AS code
    FROM log l LEFT JOIN crm_candidates c ON c.candidate_id = l.candidate_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY candidate_id, joborder_id ORDER BY event_at DESC, id DESC) AS rn FROM ev
),
snap AS (
    SELECT candidate_id, joborder_id,
           min(event_at) FILTER (WHERE code = 400) AS sub, min(event_at) FILTER (WHERE code = 500) AS iv,
           min(event_at) FILTER (WHERE code = 600) AS offr, min(event_at) FILTER (WHERE code = 800) AS plc,
           min(event_at) FILTER (WHERE code NOT IN (400, 500, 600, 800)) AS ex,
           max(CASE WHEN rn = 1 THEN code END) AS cur
    FROM ranked GROUP BY 1, 2
),
ind AS (SELECT name, min(code) AS code FROM ref_codes WHERE list_name = 'industry' GROUP BY name),
dis AS (SELECT name, min(code) AS code FROM ref_codes WHERE list_name = 'discipline' GROUP BY name),
off AS (SELECT office_name, CAST(row_number() OVER (ORDER BY office_name) AS INTEGER) AS officekey FROM ref_offices),
jobkeys AS (
    SELECT j.joborder_id, j.company_id AS clientkey, COALESCE(i.code, -1) AS industrykey,
           COALESCE(d.code, -1) AS disciplinekey, COALESCE(u.user_id, -1) AS consultantkey,
           COALESCE(o.officekey, -1) AS officekey
    FROM crm_job_orders j
    LEFT JOIN crm_companies co ON co.company_id = j.company_id
    LEFT JOIN ind i ON i.name = co.sub_sector
    LEFT JOIN dis d ON d.name = j.discipline
    LEFT JOIN crm_users u ON u.user_id = j.recruiter
    LEFT JOIN off o ON o.office_name = j.owning_office
),
st AS (SELECT code FROM ref_codes WHERE list_name = 'status')
SELECT s.candidate_id, s.joborder_id,
       COALESCE(k.joborder_id, -1) AS vacancykey, COALESCE(k.clientkey, -1) AS clientkey,
       COALESCE(k.industrykey, -1) AS industrykey, COALESCE(k.disciplinekey, -1) AS disciplinekey,
       COALESCE(k.consultantkey, -1) AS consultantkey, COALESCE(k.officekey, -1) AS officekey,
       CASE WHEN s.cur IN (SELECT code FROM st) THEN s.cur ELSE -1 END AS currentstagekey,
       COALESCE(CAST(strftime(s.sub, '%Y%m%d') AS INTEGER), -1) AS submitteddatekey,
       CAST(strftime(s.iv, '%Y%m%d') AS INTEGER) AS interviewdatekey,
       CAST(strftime(s.offr, '%Y%m%d') AS INTEGER) AS offerdatekey,
       CAST(strftime(s.plc, '%Y%m%d') AS INTEGER) AS placeddatekey,
       CAST(strftime(s.ex, '%Y%m%d') AS INTEGER) AS exitdatekey,
       CAST(s.iv IS NOT NULL AS INTEGER) AS reachedinterview, CAST(s.offr IS NOT NULL AS INTEGER) AS reachedoffer,
       CAST(s.plc IS NOT NULL AS INTEGER) AS isplaced, CAST(s.ex IS NOT NULL AS INTEGER) AS isexited,
       CAST(s.plc IS NULL AND s.ex IS NULL AS INTEGER) AS isopen,
       CAST(date_diff('day', CAST(s.sub AS DATE), CAST(s.iv AS DATE)) AS INTEGER) AS daystointerview,
       CAST(date_diff('day', CAST(s.sub AS DATE), CAST(s.offr AS DATE)) AS INTEGER) AS daystooffer,
       CAST(date_diff('day', CAST(s.sub AS DATE), CAST(s.plc AS DATE)) AS INTEGER) AS daystoplaced,
       CASE c.can_relocate WHEN '1' THEN TRUE WHEN '0' THEN FALSE END AS can_relocate
FROM snap s
LEFT JOIN jobkeys k ON k.joborder_id = s.joborder_id
LEFT JOIN crm_candidates c ON c.candidate_id = s.candidate_id AND c.merged_into_id IS NULL
