-- Vacancies with no discipline.
SELECT joborder_id FROM crm_job_orders WHERE discipline IS NULL
