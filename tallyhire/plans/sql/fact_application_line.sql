-- One row per distinct status change with stage keys and days since the application's previous change.
WITH log AS (SELECT DISTINCT * FROM crm_status_history),
ev AS (
    SELECT l.candidate_joborder_status_history_id AS id, COALESCE(c.merged_into_id, l.candidate_id) AS candidate_id,
           l.joborder_id, l.date AS event_at, l.status_from, l.status_to
    FROM log l LEFT JOIN crm_candidates c ON c.candidate_id = l.candidate_id
),
st AS (SELECT code FROM ref_codes WHERE list_name = 'status'),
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
)
SELECT e.id AS applicationlineid, e.candidate_id, e.joborder_id,
       COALESCE(k.joborder_id, -1) AS vacancykey, COALESCE(k.clientkey, -1) AS clientkey,
       COALESCE(k.industrykey, -1) AS industrykey, COALESCE(k.disciplinekey, -1) AS disciplinekey,
       COALESCE(k.consultantkey, -1) AS consultantkey, COALESCE(k.officekey, -1) AS officekey,
       CASE WHEN e.status_to IN (SELECT code FROM st) THEN e.status_to ELSE -1 END AS statustokey,
       CASE WHEN e.status_from IN (SELECT code FROM st) THEN e.status_from ELSE -1 END AS statusfromkey,
       CAST(strftime(e.event_at, '%Y%m%d') AS INTEGER) AS eventdatekey, e.event_at,
       CAST(date_diff('day', CAST(lag(e.event_at) OVER (PARTITION BY e.candidate_id, e.joborder_id
                                                       ORDER BY e.event_at, e.id) AS DATE),
                      CAST(e.event_at AS DATE)) AS INTEGER) AS daysinpreviousstage
FROM ev e LEFT JOIN jobkeys k ON k.joborder_id = e.joborder_id
