-- uses: fact_placement
WITH v AS (SELECT joborder_id AS k, work_arrangement FROM crm_job_orders UNION ALL SELECT -1, 'Unknown')
SELECT v.work_arrangement, count(*) AS placements, avg(p.daystofill) AS avg_days_to_offer
FROM fact_placement p LEFT JOIN v ON v.k = p.vacancykey
GROUP BY 1
