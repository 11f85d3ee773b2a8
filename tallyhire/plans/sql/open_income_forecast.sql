-- uses: fact_application, fact_placement, dim_discipline
WITH a AS (
    SELECT *, offerdatekey IS NOT NULL AND offerdatekey <> -1 AS o, interviewdatekey IS NOT NULL AND interviewdatekey <> -1 AS i,
           submitteddatekey IS NOT NULL AND submitteddatekey <> -1 AS s FROM fact_application
), rates AS (
    SELECT 'Offer' AS stage, avg(isplaced) AS r FROM a WHERE isopen = 0 AND o
    UNION ALL SELECT 'Interview', avg(isplaced) FROM a WHERE isopen = 0 AND i
    UNION ALL SELECT 'CV Sent', avg(isplaced) FROM a WHERE isopen = 0 AND s
), n AS (
    SELECT disciplinekey, CASE WHEN o THEN 'Offer' WHEN i THEN 'Interview' ELSE 'CV Sent' END AS stage, count(*) AS n
    FROM a WHERE isopen = 1 AND (o OR i OR s) GROUP BY ALL
), f AS (
    SELECT n.*, coalesce((SELECT avg(bookedfeegbp) FROM fact_placement p WHERE p.disciplinekey = n.disciplinekey),
                         (SELECT avg(bookedfeegbp) FROM fact_placement)) AS fee FROM n
)
SELECT f.disciplinekey, discipline, f.stage, n AS open_applications, r AS placement_rate, fee AS avg_fee_gbp,
       n * r * fee AS expected_income_gbp
FROM f JOIN rates USING (stage) LEFT JOIN dim_discipline d ON d.disciplinekey = f.disciplinekey
