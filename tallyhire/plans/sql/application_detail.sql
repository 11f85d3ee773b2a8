-- uses: fact_application
WITH v AS (
    SELECT joborder_id AS k, title AS job_title, status AS job_status, work_arrangement, start_date AS expected_start_date
    FROM crm_job_orders UNION ALL SELECT -1, 'Unknown', 'Unknown', 'Unknown', NULL
), d AS (SELECT code AS k, name AS discipline FROM ref_codes WHERE list_name = 'discipline' UNION ALL SELECT -1, 'Unknown'),
c AS (SELECT company_id AS k, name AS client_name FROM crm_companies UNION ALL SELECT -1, 'Unknown'),
i AS (SELECT code AS k, group_name AS industry, name AS sub_sector FROM ref_codes WHERE list_name = 'industry'
      UNION ALL SELECT -1, 'Unknown', 'Unknown'),
u AS (SELECT user_id AS k, first_name || ' ' || last_name AS consultant_name, team, office AS consultant_office
      FROM crm_users UNION ALL SELECT -1, 'Unknown', 'Unknown', 'Unknown')
SELECT v.job_title, v.job_status, v.work_arrangement, v.expected_start_date, d.discipline, c.client_name, i.industry,
       i.sub_sector, a.can_relocate, u.consultant_name, u.team, u.consultant_office,
       sum(a.reachedinterview) AS reached_interview, sum(a.reachedoffer) AS reached_offer, sum(a.isplaced) AS placed,
       sum(a.isexited) AS did_not_progress, sum(a.isopen) AS open, avg(a.daystointerview) AS avg_days_to_interview,
       avg(a.daystooffer) AS avg_days_to_offer, avg(a.daystoplaced) AS avg_days_to_placed
FROM fact_application a
LEFT JOIN v ON v.k = a.vacancykey LEFT JOIN d ON d.k = a.disciplinekey LEFT JOIN c ON c.k = a.clientkey
LEFT JOIN i ON i.k = a.industrykey LEFT JOIN u ON u.k = a.consultantkey
GROUP BY ALL
