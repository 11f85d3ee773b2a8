-- Vacancies with the smallest and largest number in the salary text; "k" stands for thousands.
WITH amounts AS (
    SELECT joborder_id,
           CAST(regexp_extract(found, '[0-9]+') AS DECIMAL(30, 0)) * (CASE WHEN ends_with(found, 'k') THEN 1000 ELSE 1 END) AS amount
    FROM (SELECT joborder_id, unnest(regexp_extract_all(replace(salary, ',', ''), '[0-9]+k?')) AS found FROM crm_job_orders)
), ranges AS (
    SELECT joborder_id, min(amount) AS lowest, max(amount) AS highest FROM amounts GROUP BY joborder_id
)
SELECT j.joborder_id, j.salary AS salary_text, CAST(r.lowest AS DECIMAL(18, 2)) AS salary_min,
       CAST(r.highest AS DECIMAL(18, 2)) AS salary_max, j.discipline, j.date_created AS created_at,
       j.start_date AS expected_start_date
FROM crm_job_orders j LEFT JOIN ranges r USING (joborder_id)
