-- uses: stage_job_orders
SELECT joborder_id, salary_text FROM stage_job_orders WHERE salary_min IS NULL
