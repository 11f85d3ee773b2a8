-- uses: fact_placement, dim_date
WITH v AS (SELECT joborder_id AS k, work_arrangement, CAST(date_created AS DATE) AS created FROM crm_job_orders
           UNION ALL SELECT -1, 'Unknown', NULL),
p AS (
    SELECT v.work_arrangement, f.daystofill, v.created, v.created + f.daystofill AS offered
    FROM fact_placement f LEFT JOIN v ON v.k = f.vacancykey
)
SELECT work_arrangement, count(*) AS placements,
       avg((SELECT count(*) FROM dim_date d WHERE d.is_working_day AND d.date > p.created AND d.date <= p.offered
            AND p.created >= DATE '2022-04-01' AND p.offered <= DATE '2028-03-31')
           ) FILTER (WHERE p.offered IS NOT NULL AND p.created >= DATE '2022-04-01' AND p.offered <= DATE '2028-03-31')
           AS avg_working_days_to_fill,
       avg(daystofill) AS avg_days_to_fill
FROM p GROUP BY 1
