-- uses: fact_placement
SELECT placement_ref, weeksworked,
       CASE WHEN weeksworked <= 4 THEN 100 WHEN weeksworked <= 8 THEN 50 WHEN weeksworked <= 12 THEN 25 ELSE 0 END AS rebate_pct,
       ROUND(bookedfeegbp * CASE WHEN weeksworked <= 4 THEN 100 WHEN weeksworked <= 8 THEN 50
                                 WHEN weeksworked <= 12 THEN 25 ELSE 0 END / 100, 2) AS rebate_gbp
FROM fact_placement WHERE isfalloff = 1
