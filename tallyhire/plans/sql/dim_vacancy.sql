-- uses: stage_job_orders
SELECT j.joborder_id AS vacancykey, j.title AS job_title, j.status AS job_status,
       COALESCE(j.discipline, 'Unknown') AS vacancy_discipline, j.work_arrangement, j.owning_office,
       j.city AS vacancy_city, j.country AS vacancy_country, j.openings, s.salary_text, s.salary_min, s.salary_max,
       o.currency_code AS salary_currency, CAST(j.date_created AS DATE) AS created_date,
       j.start_date AS expected_start_date
FROM crm_job_orders j
JOIN stage_job_orders s ON s.joborder_id = j.joborder_id
LEFT JOIN ref_offices o ON o.office_name = j.owning_office
UNION ALL
SELECT -1, 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL
