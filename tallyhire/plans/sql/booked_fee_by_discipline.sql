-- uses: fact_placement
WITH d AS (SELECT code AS k, name AS discipline FROM ref_codes WHERE list_name = 'discipline' UNION ALL SELECT -1, 'Unknown')
SELECT d.discipline, count(*) AS placements, sum(p.bookedfeegbp) AS booked_fee, sum(p.salarygbp) AS salary_gbp,
       CASE WHEN sum(p.salarygbp) = 0 THEN NULL ELSE sum(p.bookedfeegbp) / sum(p.salarygbp) END AS avg_fee_pct
FROM fact_placement p LEFT JOIN d ON d.k = p.disciplinekey
GROUP BY 1
